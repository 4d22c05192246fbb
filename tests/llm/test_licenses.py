import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from rowferry.llm.licenses import LicenseRule, read_rules, scan_licenses
from rowferry.llm.queries import build_license_report
from tests.llm.support import uses_python_udf, with_edge_case_rows
from tests.support import to_multiset, get_executed_plan

RULES = read_rules()
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0; photos CC BY.": ["cc-by", "cc-by-nc-4.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This is not licensed under the GNU General Public License.": [],
    "the GNU General Public License as published by\n * the Free Software Foundation, either "
    "version 3 of the License, or\n * (at your option) any later version": [
        "gpl-3.0-or-later"
    ],
    "see http://www.apache.org/licenses/LICENSE-2.0 😀 Tous droits réservés": [
        "all-rights-reserved",
        "apache-2.0",
    ],
    "Permit licenses émit license, ſmit license cc bye K": [],
}


def split_into_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_detections(text, rules):
    """Return all detections as (start, end, rule, suppressed).

    Skips the keyword prefilter and resolves overlaps by pairwise comparison.
    """
    normalized = f" {' '.join(split_into_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def is_contained_in(d, other):
        return (
            other[0] <= d[0]
            and d[1] <= other[1]
            and (other[:2] != d[:2] or other[2] < d[2])
        )

    outermost = [
        d for d in matches if not any(is_contained_in(d, other) for other in matches)
    ]
    lower_priority = [
        d
        for d in outermost
        for o in outermost
        if o[0] < d[1] and d[0] < o[1] and o[2] < d[2]
    ]
    return sorted((*d, d not in outermost or d in lower_priority) for d in matches)


def detections(row):
    return sorted((d.start, d.end, d.rule, d.suppressed) for d in row.detections)


def test_assigns_most_specific_license_label(documents):
    rows = scan_licenses(documents(enumerate(NOTICES))).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert [detections(row) for row in rows] == [
        brute_force_detections(text, RULES) for text in NOTICES
    ]
    assert [row.score for row in rows][2:5] == [1.0, 0.85, 0.0]


def test_overlap_resolution_matches_brute_force(documents):
    patterns = ["b c", "a b", "a b(?: [ab])*", "c a|b", "(?:c )+a b", "b c"]
    rules = [LicenseRule(p, "name", 0.5, ("a", "b"), p) for p in patterns]
    texts = [
        " ".join("abc"[n // 3**pos % 3] for pos in range(7)) for n in range(0, 3**7, 5)
    ]
    for row in scan_licenses(documents(enumerate(texts)), rules).collect():
        assert detections(row) == brute_force_detections(texts[row.doc_id], rules)


@settings(
    max_examples=1500,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(match.split(" ")) & set(rule.keywords)


def test_report_counts_all_base_phrase_occurrences(spark, corpus, with_documents):
    rows = with_edge_case_rows([*NOTICES, *corpus.values(), "é MIT-license " * 20_000])

    def build_expected_row(doc_id, text):
        words = split_into_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if phrase.startswith(words[start])
            and words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        return doc_id, len(words), len(matches), first, last, ",".join(labels)

    report_df = build_license_report(spark, with_documents(rows))
    report_rows = report_df.collect()
    assert to_multiset(row[:6] for row in report_rows) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report_rows
    )
    assert not uses_python_udf(report_df) and "Exchange" not in get_executed_plan(
        report_df
    )


def test_tokenization_uses_split_instead_of_regexp_extract_all(spark, corpus_dir):
    plan = get_executed_plan(build_license_report(spark, corpus_dir))
    assert "split(text" in plan
    assert "regexp_extract_all(text" not in plan


def test_splits_only_on_ascii_separators_without_empty_tokens(documents):
    # Synthetic data: put each character before, between and after the words of a license notice.
    chars = [
        *map(chr, range(0x100)),
        "\N{KELVIN SIGN}",
        "\N{LINE SEPARATOR}",
        "İ",
        "😀",
    ]
    rows = with_edge_case_rows([*(f"{c}MIT{c}{c}License{c}" for c in chars), *chars])
    actual = scan_licenses(documents(rows)).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, *detections(row)) for row in actual
    ) == to_multiset(
        (doc_id, len(split_into_words(text)), *brute_force_detections(text, RULES))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).collect() == []
