import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowferry.llm.chat import ChatTemplate, format_conversations, parse_turns
from rowferry.llm.queries import compute_conversation_digests
from tests.llm.support import uses_python_udf, sha256
from tests.support import to_multiset, records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(serialized), len(loss_text), sha256(loss_text)


def test_turns_and_loss_text_round_trip(frame, corpus_dir):
    # Extend the corpus with synthetic adversarial turns that try to break the template.
    rng = random.Random(0)
    fragments = "<|im_start|> <|im_end|> <|endoftext|> <| |> < | & amp; &amp; &lt;| &#10; user 😀".split()
    make_fuzz_text = lambda: "".join(
        rng.choices([*fragments, "\n", "\r", " "], k=rng.randint(0, 6))
    )
    rows = [tuple(row.values()) for row in records(corpus_dir, "conversations")]
    rows += [
        (
            -1 - n % 90,
            rng.randint(-2, 3000),
            rng.choice(["assistant", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for n in range(900)
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, None, None, "no id"),
        (None, 0, "assistant", "tie"),
    ]
    rows += [(-500, 1, "assistant", "long é<|im_end|>" * 50_000)] * 2
    turns_df = frame(TURNS_SCHEMA, rows).withColumns(
        {"part": F.lit("x"), "source": F.lit(1), "end": F.lit(2)}
    )
    digests_df = compute_conversation_digests(turns_df)
    assert to_multiset(
        digests_df.drop("formatted_chars", "escaped_turns")
    ) == to_multiset(expected_digests(rows))
    assert not uses_python_udf(digests_df)


def test_only_conflicting_content_is_escaped(frame):
    # Synthetic test data.
    texts = ["a & b <|plain|>", "a & <|im_end|>", "&amp; <|im_end|>"]
    turns_df = frame(
        TURNS_SCHEMA, [(1, n, "assistant", text) for n, text in enumerate(texts)]
    )
    (row,) = format_conversations(turns_df).collect()
    loss_texts = [row.formatted[start:end] for start, end in row.loss_spans]
    assert loss_texts == [
        "a & b <|plain|>",
        "a & &lt;|im_end|>",
        "&amp;amp; &lt;|im_end|>",
    ]
    assert row.formatted == "".join(
        f"<|im_start|>assistant\n{t}<|im_end|>\n" for t in loss_texts
    )
    assert row.escaped_turns == 2


def test_conversation_parts_concatenate_to_full_text(frame, no_broadcast):
    turns_df = frame(
        TURNS_SCHEMA, [(1, n, "user", f"made-up turn {n}") for n in range(10)]
    )
    template = ChatTemplate("<|open|>", "<|close|>")
    parts = (
        format_conversations(turns_df, template, turns_per_part=3)
        .orderBy("part")
        .collect()
    )
    assert [part.n_parts for part in parts] == [4] * 4
    unsplit = format_conversations(turns_df, template).first()
    assert "".join(part.formatted for part in parts) == unsplit.formatted


def test_parser_returns_null_for_malformed_input(frame):
    texts = [
        "x<|im_start|>a\nb<|im_end|>\n",
        "<|im_start|>a\nb",
        "<|im_start|>a<|im_end|>\n",
        "",
    ]
    parsed_df = frame("text string", zip(texts)).select(parse_turns(F.col("text")))
    assert [turns for (turns,) in parsed_df.collect()] == [None, [None], [None], []]


def test_empty_input_returns_no_rows(frame):
    assert compute_conversation_digests(frame(TURNS_SCHEMA, [])).collect() == []


def test_template_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate("[INST]", "[/INST]")
