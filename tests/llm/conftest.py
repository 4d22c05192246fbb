import os
from pathlib import Path

import pytest

from tests.support import records


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the test corpus texts keyed by doc_id."""
    return {row["doc_id"]: row["text"] for row in records(corpus_dir, "documents")}


@pytest.fixture
def documents(frame):
    """Build a DataFrame of (doc_id, text) plus columns that collide with operator column names."""
    conflicting_cols = (
        "row row_key words score kept blob findings spans size node masked".split()
    )
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"{name} string" for name in conflicting_cols),
            "`a.b` int",
        ]
    )
    return lambda rows: frame(schema, [(*row, *conflicting_cols, 1) for row in rows])


@pytest.fixture
def with_documents(documents, tmp_path):
    """Write (doc_id, text) rows as the documents table in a temporary data directory."""

    def write_documents(rows) -> str:
        documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_documents
