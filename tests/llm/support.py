"""Test helpers for generating synthetic text and computing digests in the report format."""

import hashlib
import random

from tests.support import get_executed_plan


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def with_edge_case_rows(texts) -> list[tuple[int | None, str | None]]:
    """Enumerate the texts and append edge-case rows.

    Adds null, empty and whitespace-only texts, a duplicate row, a duplicate ID and a null ID.
    """
    rows = list(enumerate([*texts, None, "", " \n\t"]))
    return [*rows, rows[0], (0, rows[1][1]), (None, rows[0][1])]


def uses_python_udf(df) -> bool:
    return any(
        name in get_executed_plan(df) for name in ("Python", "InArrow", "InPandas")
    )
