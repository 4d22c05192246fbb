"""License detection using prioritized regex rules, in Spark SQL and without a shuffle.

Each text is split into lowercase words, and a rule is evaluated only if one of its keywords occurs.
Overlapping detections are then resolved in two steps. A detection contained in another is
suppressed because the longer match is more specific, e.g. "cc by" within "cc by nc 4 0". For
identical or partially overlapping spans, the earlier rule takes priority.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col
from rowferry.llm.expressions import (
    with_column_no_inline,
    large_literal,
    let,
    match_end_offsets,
    record,
    running,
    clean_text_col,
)

# Java regex uses a lookup table for enumerated characters. Ranges are slower, especially negated.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_RULES_SCHEMA = (
    "array<struct<label string, kind string, confidence double, pattern string>>"
)
_SHORTHANDS = {
    "LIC": "licen[cs]e",
    "VER": "(?:version |ver |v ?)?",
    "SPDX": "spdx license identifier",
    "CC": "creative commons attribution",
    "FSF": "(?:as published by the free software foundation (?:inc )?(?:either )?)?",
    "LATER": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
}


@dataclass(frozen=True)
class LicenseRule:
    """A license signature: a regex matched against whole words joined by single spaces.

    Every match must contain one of the keywords as a whole word. A rule without a label reports no
    license and only suppresses the detections contained in its matches.
    """

    label: str | None
    kind: str
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def read_rules(path: Path | None = None) -> list[LicenseRule]:
    """Read rules from a file in priority order. The built-in rules file documents the format."""
    rules, kind, confidence = [], "", 1.0
    for line in (
        (path or Path(__file__).with_name("license_rules.txt")).read_text().splitlines()
    ):
        if header := re.fullmatch(r"\[(\w+) ([\d.]+)\]", line):
            kind, confidence = header[1], float(header[2])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                "|".join(_SHORTHANDS), lambda match: _SHORTHANDS[match[0]], pattern
            )
            label = None if label == "-" else label
            rules.append(
                LicenseRule(
                    label, kind, confidence, tuple(keywords.split(",")), pattern
                )
            )
    return rules


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licenses and return doc_id, n_words, detections, labels and score for each row.

    Each detection has zero-based start and end word offsets (end exclusive), the rule's index,
    label, kind and confidence, and a suppressed flag. `labels` contains the sorted, distinct labels
    of the unsuppressed, labeled detections. `score` is their highest confidence, or 0 if none.

    Null or empty text has no words and no detections. Texts are not truncated, and runtime is
    O(n log n) in the number of detections. Rows are processed independently, including those with
    null or duplicate IDs. Other columns are ignored, and empty input produces empty output.
    """
    rules = read_rules() if rules is None else rules
    # The Kelvin sign is the only non-ASCII character that lowercases to plain ASCII.
    text = F.replace(
        clean_text_col(text_col), F.lit("\N{KELVIN SIGN}"), F.lit("\ufffd")
    )
    df = docs.select(quoted_col(id_col).alias("doc_id"), F.lower(text).alias("text"))
    df = with_column_no_inline(
        df, "words", F.array_remove(F.split("text", f"[{_SEPARATORS}]+"), "")
    )
    df = with_column_no_inline(
        df, "detections", let(_detect_licenses(F.col("words"), rules), _resolve)
    )
    accepted = F.filter(
        "detections", lambda d: ~d["suppressed"] & d["label"].isNotNull()
    )
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "detections",
        F.sort_array(F.array_distinct(accepted["label"])).alias("labels"),
        F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)).alias("score"),
    )


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of keyword-prefiltered rules, by start, descending length, then rule."""
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_id)
    keyword_map = large_literal(keyword_index, "map<string, array<int>>")
    keywords = F.array_intersect(words, F.map_keys(keyword_map))
    candidates = F.array_distinct(
        F.flatten(F.transform(keywords, lambda word: keyword_map[word]))
    )
    rule_table = large_literal(
        [vars(r) | {"pattern": f" (?:{r.pattern})(?= )"} for r in rules], _RULES_SCHEMA
    )

    def match_rule(text: Column, rule_id: Column) -> Column:
        rule = rule_table[rule_id]

        def build_detection(match: Column, end: Column) -> Column:
            metadata = {name: rule[name] for name in ("label", "kind", "confidence")}
            return record(
                start=end - _word_count(match), minus_end=-end, rule=rule_id, **metadata
            )

        def locate_matches(matches: Column) -> Column:
            ends = match_end_offsets(text, rule["pattern"], matches, _word_count)
            return F.zip_with(matches, ends, build_detection)

        return let(F.regexp_extract_all(text, rule["pattern"], 0), locate_matches)

    def apply_rules(rule_ids: Column) -> Column:
        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return let(
            F.when(F.size(rule_ids) > 0, padded_text),
            lambda text: F.flatten(
                F.transform(rule_ids, lambda rule_id: match_rule(text, rule_id))
            ),
        )

    return F.sort_array(let(candidates, apply_rules))


def _word_count(piece: Column) -> Column:
    return F.octet_length(piece) - F.octet_length(
        F.replace(piece, F.lit(" "), F.lit(""))
    )


def _resolve(found: Column) -> Column:
    """Suppress sorted detections nested in an earlier one or overlapping a higher-priority one."""

    def flag_detection(d: Column, suppressed: Column) -> Column:
        metadata = {name: d[name] for name in ("rule", "label", "kind", "confidence")}
        return record(
            start=d["start"], end=-d["minus_end"], **metadata, suppressed=suppressed
        )

    def resolve_by_priority(outer: Column) -> Column:
        def resolve_detection(d: Column, i: Column) -> Column:
            # Starts and ends both increase, so d's word count bounds its overlaps on each side.
            size = -d["minus_end"] - d["start"]
            neighbors = F.transform(
                F.sequence(i - size, i + size), lambda j: F.get(outer, j)
            )

            def takes_precedence(other: Column) -> Column:
                overlaps = (other["start"] < -d["minus_end"]) & (
                    d["start"] < -other["minus_end"]
                )
                return other.isNotNull() & overlaps & (other["rule"] < d["rule"])

            return flag_detection(d, F.exists(neighbors, takes_precedence))

        return F.transform(outer, resolve_detection)

    def resolve_by_containment(min_minus_ends: Column) -> Column:
        def is_contained(d: Column, i: Column) -> Column:
            return (i > 0) & (F.get(min_minus_ends, i - 1) <= d["minus_end"])

        inner = F.transform(
            F.filter(found, is_contained), lambda d: flag_detection(d, F.lit(True))
        )
        outer = F.filter(found, lambda d, i: ~is_contained(d, i))
        return F.sort_array(F.concat(inner, let(outer, resolve_by_priority)))

    return let(running(found["minus_end"], F.least), resolve_by_containment)
