import itertools
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rowferry.llm.piece_model import NORMAL, PieceModel, read_piece_model
from rowferry.llm.prefix_table import PrefixTableEncoder
from rowferry.llm.queries import load_tokenizer_model, build_token_report
from rowferry.llm.tokenization import decode, encode
from tests.llm.support import sha256, with_edge_case_rows
from tests.support import to_multiset

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
)
MODEL = load_tokenizer_model()
ENCODER = PrefixTableEncoder(MODEL)
TEXTS = [
    "  two  spaces▁and ▁▁ marks ",
    "<s> <unk> <0x41> \0\t\r\n� 😀𠀀 漢字",
    *(f"a{' ' * count}b" for count in range(70)),
    "ab" * 100_000,
    " " * 5000,
]


def apply_naive_bpe_merges(text, scores):
    symbols = list(text)
    while True:
        pairs = map("".join, itertools.pairwise(symbols))
        candidates = [
            (scores[pair], -pos) for pos, pair in enumerate(pairs) if pair in scores
        ]
        if not candidates:
            return symbols
        pos = -max(candidates)[1]
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(MODEL.pieces) | st.text(max_size=3) | st.just("  "), max_size=12
    )
)
def test_encode_matches_sentencepiece(pieces):
    text = "".join(pieces)
    assert ENCODER.encode(pa.array([text])).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text)
    ]


def test_encode_matches_naive_bpe_with_tied_scores_and_unreachable_pieces():
    rng = random.Random(0)
    for _ in range(300):
        multi_char_pieces = (
            "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)
        )
        scores = {piece: rng.randint(-4, 0) for piece in ["a", "b", *multi_char_pieces]}
        model = PieceModel(
            tuple(scores), tuple(scores.values()), (NORMAL,) * len(scores), False
        )
        texts = ["".join(rng.choices("ab", k=size)) for size in (30, 30, 80)]
        for text, ids in zip(
            texts, PrefixTableEncoder(model).encode(pa.array(texts)).to_pylist()
        ):
            assert [model.pieces[i] for i in ids] == apply_naive_bpe_merges(
                text, scores
            )


def test_report_matches_sentencepiece(spark, corpus, with_documents):
    rows = with_edge_case_rows([*TEXTS, *corpus.values()])

    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text or "")
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_TOKENIZER.decode(ids)),
        )

    assert to_multiset(build_token_report(spark, with_documents(rows))) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_decode_matches_sentencepiece(frame):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        259,
        29871,
        278,
        262,
        *(3 + byte for byte in " é😀▁".encode()),
    ]
    id_sequences = [
        rng.choices(edge_case_ids, k=rng.randint(0, 6)) for _ in range(3000)
    ]
    encoded_df = frame(
        "doc_id bigint, ids array<int>",
        [*enumerate(id_sequences), (-1, None), (-2, [None, 278])],
    )
    expected = [
        *enumerate(map(REFERENCE_TOKENIZER.decode, id_sequences)),
        (-1, ""),
        (-2, REFERENCE_TOKENIZER.decode([278])),
    ]
    assert to_multiset(decode(encoded_df, MODEL)) == to_multiset(expected)


def test_empty_input_returns_no_rows(documents):
    assert encode(documents([]), MODEL).collect() == []


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "unigram.model").write_bytes(bytes([0x12, 2, 0x18, 1]))
    with pytest.raises(ValueError, match="other than BPE"):
        read_piece_model(tmp_path / "unigram.model")
