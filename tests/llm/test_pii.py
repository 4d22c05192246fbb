import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.pii import find_pii, fit_pii, generate_surrogate_examples
from rowferry.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from rowferry.llm.queries import build_pii_report
from rowferry.llm.segments import FEATURE_BITS
from rowferry.llm.semi_crf import Lattice, SemiCrf, viterbi_decode, decode
from rowferry.llm.surrogates import plant_entities
from tests.llm.support import make_random_words, sha256, with_edge_case_rows
from tests.support import to_multiset

# All names, numbers and addresses in this file are synthetic test data.
TEXTS = [
    "😀 a.b@c.example_d@e.org, 10.0.0.255 1.2.3.256 0001.2.3.4.5 4111 1111 1111 1111",
    "4111111111111112 +1 (555) 010-9999 +12 34 +4111111111111111",
]
CARD_OR_PHONE_PATTERN = r"[0-9]{16}|\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}"


def find_pii_with_regex(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: max(map(int, m.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda m: 13 <= len(get_digits(m)) <= 19
        and is_luhn_valid(get_digits(m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 9 <= len(get_digits(m)) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_non_overlapping_entity_sets(entities):
    """Yield every non-overlapping subset of (end, start, kind, score) entities, each in text order."""
    yield []
    for entity in entities:
        for rest in enumerate_non_overlapping_entity_sets(
            [other for other in entities if other[1] >= entity[0]]
        ):
            yield [entity, *rest]


def total(labelling, transitions):
    transition_scores = (
        transitions[a[2], b[2]]
        for a, b in itertools.pairwise(labelling)
        if a[0] == b[1]
    )
    return sum(entity[3] for entity in labelling) + sum(transition_scores)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_pii(
        generate_surrogate_examples(
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
        )
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (1", "0", "25", "4111", "b.c", "1.2.", "é"]),
        max_size=25,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_pii_with_regex(
        "".join(fragments)
    )


def test_viterbi_finds_highest_scoring_labelling():
    rng = np.random.default_rng(0)
    for _ in range(200):
        transitions = rng.normal(size=(2, 2))
        spans = {
            (s + n, s, kind)
            for s, n, kind in rng.integers([0, 1, 0], [7, 4, 2], (9, 3)).tolist()
        }
        scores = {span: rng.normal() for span in spans}
        entities = [(*span, score) for span, score in scores.items()]
        path = [
            (e, s, k, scores[e, s, k])
            for s, e, k in viterbi_decode(entities, transitions)
        ]
        best_score = max(
            total(labelling, transitions)
            for labelling in enumerate_non_overlapping_entity_sets(entities)
        )
        assert total(path, transitions) == pytest.approx(best_score)


def test_likelihood_matches_enumeration_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = SemiCrf(
        ("a", "b"), rng.normal(0, 0.2, (1 << FEATURE_BITS, 2)), rng.normal(size=(2, 2))
    )
    lattice = Lattice([("12 x 3 45", [Span("a", 0, 4), Span("b", 5, 6)])], model.kinds)
    scores = model.scores(lattice.features)
    entities = [
        (lattice.ends[i], lattice.starts[i], k, s)
        for (i, k), s in np.ndenumerate(scores)
    ]
    offset = lattice.starts.min()
    true_entities = [
        e
        for e in entities
        if e[:3] in ((offset + 2, offset, 0), (offset + 3, offset + 2, 1))
    ]
    log_partition = np.logaddexp.reduce(
        [
            total(labelling, model.transitions)
            for labelling in enumerate_non_overlapping_entity_sets(entities)
        ]
    )
    log_likelihood, feature_grads, transition_grads = lattice.gradients(model)
    assert log_likelihood == pytest.approx(
        total(true_entities, model.transitions) - log_partition
    )

    def estimate_gradient(params, index):
        params[index] += 1e-6
        perturbed = lattice.gradients(model)[0]
        params[index] -= 1e-6
        return pytest.approx((perturbed - log_likelihood) / 1e-6, abs=1e-4)

    assert all(
        transition_grads[index] == estimate_gradient(model.transitions, index)
        for index in np.ndindex(2, 2)
    )
    for slot, feature in list(enumerate(lattice.used_features))[::9]:
        assert feature_grads[slot, 1] == estimate_gradient(model.weights, (feature, 1))


def test_exact_span_precision_and_recall_on_unseen_text(model):
    rng = random.Random(0)
    held_out = [
        plant_entities(make_random_words(rng.randint(4, 12), n), n) for n in range(600)
    ]
    predictions = decode(model, [text for text, _ in held_out])
    true_positives = sum(
        len(set(spans) & set(true_spans))
        for spans, (_, true_spans) in zip(predictions, held_out)
    )
    assert true_positives >= 0.93 * len(held_out) and true_positives >= 0.93 * sum(
        map(len, predictions)
    )


def test_model_detects_pii_missed_by_patterns(documents, model):
    text = (
        "Ask Dr. Jane Roe about 12 Maple Street or call (555) 010-9999 before 2024.\n"
        "Version 2.0 costs $5.99; write to jroe [at] example.org with SSN 123-45-6789 today."
    )
    (row,) = find_pii(documents([(1, text)]), model).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
        ("name", "Jane Roe"),
        ("address", "12 Maple Street"),
        ("phone", "(555) 010-9999"),
        ("email", "jroe [at] example.org"),
        ("ssn", "123-45-6789"),
    ]


def test_report_includes_all_pattern_matches_without_false_positives(
    spark, corpus, with_documents
):
    rows = with_edge_case_rows([*TEXTS, *corpus.values(), "x 1.2.3.4 7 " * 5000])
    report_rows = build_pii_report(spark, with_documents(rows)).collect()

    def build_expected_row(doc_id, text):
        spans = find_pii_with_regex(text or "")
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        return doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans))

    assert to_multiset(row[:6] for row in report_rows) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    corpus_texts = dict(enumerate(corpus.values(), len(TEXTS)))
    for row in (row for row in report_rows if row.doc_id in corpus_texts):
        text, raw_spans = corpus_texts[row.doc_id], re.findall(
            r"(\w+):(\d+):(\d+)", row.spans
        )
        spans = {(kind, int(start), int(end)) for kind, start, end in raw_spans}
        for _, start, end in spans - set(find_pii_with_regex(text)):
            assert re.fullmatch(CARD_OR_PHONE_PATTERN, text[start:end])


def test_handles_very_long_tokens_and_empty_input(
    spark, documents, model, with_documents
):
    pii_df = find_pii(documents([(1, "a" * 300_000 + " @ .1 " + "7" * 300_000)]), model)
    assert pii_df.first().spans == []
    assert build_pii_report(spark, with_documents([])).collect() == []
