"""Incremental secret scanning over a ledger of content-addressed blobs, in Spark SQL.

Version histories are highly redundant: most versions of most paths duplicate an earlier text. Each
text is keyed by its SHA-256. The ledger records which rule versions have scanned each blob and
their findings, so a run scans only new (blob, rule version) pairs, once per blob, and joins the
findings back to every path. It stores offsets, never the secret values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.filesystem import Location
from rowferry.functions.columns import columns
from rowferry.llm.expressions import (
    large_literal,
    let,
    match_end_offsets,
    record,
    running,
    clean_text_col,
)
from rowferry.llm.joins import fits_broadcast, join_wide, pack_rows
from rowferry.llm.secret_rules import DEFAULT_RULES, SecretRule
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize, scratch_scope

_RULES_SCHEMA = """array<struct<version bigint, kind string, pattern string, markers array<string>,
    value_group int, min_chars int>>"""
_ENTRY_SCHEMA = """blob binary, rule_versions array<bigint>, findings array<struct<
    start int, end int, kind string, byte_start int, byte_end int, rule_version bigint>>"""


class SecretLedger:
    """A Parquet dataset of applied rule versions and their findings, one entry per blob and run.

    Entries are self-contained and deduplicated on read, so interrupted or concurrent runs need no
    recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.path = path
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return all ledger entries, or an empty DataFrame if the ledger does not exist yet."""
        if not Location(self.spark, self.path).exists():
            return self.spark.range(0).select(
                F.inline(large_literal([], f"array<struct<{_ENTRY_SCHEMA}>>"))
            )
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.path)

    def scan(
        self,
        docs: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's `path` (a struct of `path_cols`), blob hash and findings.

        Only the current rules apply. A finding has a kind, and start and exclusive end offsets in
        both code points and bytes. Findings are sorted by start, end and kind; findings from
        different rules may overlap.

        Null text is treated as the empty blob and has no findings. Texts are scanned in full. Each
        input row produces one output row, even if its path is null or duplicated. Other columns
        are ignored, and empty input produces empty output.
        """
        path = F.struct(*columns(path_cols)).alias("path")
        hashes_df = materialize(docs.select(path, _blob_hash(text_col)))
        joined_df = skew_join(
            hashes_df, self._catch_up(docs, text_col, hashes_df), ["blob"]
        )
        return joined_df.select(
            "path", "blob", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(
        self,
        docs: DataFrame,
        text_col: str = "text",
        length_col: str | None = None,
        mask: str = "[REDACTED]",
    ) -> DataFrame:
        """Replace each group of overlapping findings with one `mask`, keeping all rows and columns.

        `length_col`, if present, is updated to the length of the redacted text. Rows without
        findings, including those with null text, are unchanged. Duplicate rows are preserved.
        """
        hashes_df = materialize(docs.select(_blob_hash(text_col)))
        findings_df = self._catch_up(docs, text_col, hashes_df)
        packed_df = pack_rows(docs, _blob_hash(text_col))
        joined_df = join_wide(
            packed_df, findings_df, ["blob"], "left", F.size("findings"), like=hashes_df
        )
        row, findings = F.col("row"), F.col("findings")
        masked = F.when(
            findings.isNotNull(),
            _mask_findings(F.make_valid_utf8(row[text_col]), findings, mask),
        )
        updates = {text_col: F.col("masked"), length_col: F.length("masked")}

        def resolve_column(name: str) -> Column:
            return (
                F.coalesce(updates[name], row[name]) if name in updates else row[name]
            )

        output_cols = [resolve_column(name).alias(name) for name in docs.columns]
        return joined_df.withColumn("masked", masked).select(output_cols)

    def _catch_up(
        self, docs: DataFrame, text_col: str, hashes_df: DataFrame
    ) -> DataFrame:
        """Scan and record new (blob, rule) pairs, then return the blobs that have findings."""
        current_versions = large_literal(
            [rule.version for rule in self.rules], "array<bigint>"
        )
        with scratch_scope(self.spark):
            scanned_df = (
                self.entries()
                .groupBy("blob")
                .agg(_collect_distinct("rule_versions").alias("seen"))
            )
            needs_scan = F.col("seen").isNull() | (
                F.size(F.array_except(current_versions, "seen")) > 0
            )
            distinct_hashes_df = hashes_df.select("blob").distinct()
            pending_df = materialize(
                distinct_hashes_df.join(scanned_df, "blob", "left").filter(needs_scan)
            )
            if pending_count := pending_df.count():
                texts_df = docs.select(
                    _blob_hash(text_col), clean_text_col(text_col).alias("text")
                )
                blobs_df = _deduplicate_pending_blobs(
                    texts_df,
                    pending_df,
                    mostly_seen=2 * pending_count < hashes_df.count(),
                )
                self._new_entries(blobs_df).write.parquet(self.path, "append")

        current_findings = F.filter(
            "findings",
            lambda finding: F.array_contains(current_versions, finding["rule_version"]),
        )
        entries_df = self.entries().select("blob", current_findings.alias("findings"))
        merged_findings = F.sort_array(_collect_distinct("findings")).alias("findings")
        return materialize(
            entries_df.filter(F.size("findings") > 0)
            .groupBy("blob")
            .agg(merged_findings)
        )

    def _new_entries(self, blobs_df: DataFrame) -> DataFrame:
        rules = large_literal(
            [vars(rule) | {"version": rule.version} for rule in self.rules],
            _RULES_SCHEMA,
        )
        seen_versions = F.coalesce("seen", F.array())
        text = F.col("text")
        pending_rules = F.filter(
            rules, lambda rule: ~F.array_contains(seen_versions, rule["version"])
        )
        candidate_rules = F.filter(
            pending_rules,
            lambda rule: F.exists(rule["markers"], lambda m: text.contains(m)),
        )
        findings = F.flatten(
            F.transform(candidate_rules, lambda rule: _find_rule_matches(text, rule))
        )
        return blobs_df.select(
            "blob",
            pending_rules["version"].alias("rule_versions"),
            findings.alias("findings"),
        )


def _blob_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(clean_text_col(text_col), 256)).alias("blob")


def _collect_distinct(array_col: str) -> Column:
    """Collect the distinct elements across a blob's entries. Each run adds at most one entry."""
    return F.array_distinct(F.flatten(F.collect_list(array_col)))


def _deduplicate_pending_blobs(
    texts_df: DataFrame, pending_df: DataFrame, mostly_seen: bool
) -> DataFrame:
    """Join the pending blobs to their texts, deduplicating before the shuffle.

    If few blobs are pending, as in most incremental runs, only their texts are shuffled.
    """
    if mostly_seen and fits_broadcast(
        pending_df, 1 + F.zeroifnull(F.array_size("seen"))
    ):
        return texts_df.join(F.broadcast(pending_df), "blob").dropDuplicates(["blob"])
    return texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")


def _find_rule_matches(text: Column, rule: Column) -> Column:
    pattern = rule["pattern"]

    def build_finding(hit: Column) -> Column:
        return record(
            start=hit["end"] - F.length(hit["match"]),
            end=hit["end"],
            kind=rule["kind"],
            byte_start=hit["byte_end"] - F.octet_length(hit["match"]),
            byte_end=hit["byte_end"],
            rule_version=rule["version"],
        )

    def locate_matches(matches: Column) -> Column:
        hits = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, pattern, rule["value_group"]).alias("value"),
            match_end_offsets(text, pattern, matches, F.length).alias("end"),
            match_end_offsets(text, pattern, matches, F.octet_length).alias("byte_end"),
        )
        valid_hits = F.filter(
            hits, lambda hit: F.length(hit["value"]) >= rule["min_chars"]
        )
        return F.when(
            F.size(matches) > 0, F.transform(valid_hits, build_finding)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Mask the findings, slicing by byte offset to avoid counting characters from the start."""

    def apply_mask(text_bytes: Column, max_ends: Column) -> Column:
        def extract_gap_before(finding: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = finding["byte_start"] - prev_end
            return F.when(
                gap >= 0, F.substr(text_bytes, prev_end + 1, gap).cast("string")
            )

        suffix = F.substr(text_bytes, F.element_at(max_ends, -1) + 1).cast("string")
        return F.array_join(
            F.array_append(F.transform(findings, extract_gap_before), suffix), mask
        )

    max_ends = running(findings["byte_end"], F.greatest)
    return let(
        text.cast("binary"),
        lambda text_bytes: let(max_ends, lambda ends: apply_mask(text_bytes, ends)),
    )
