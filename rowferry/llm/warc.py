"""Write web pages to WARC archives and read them back as complete payloads.

Large responses are split into segments, which may end up in different files. The reader groups
continuation records by origin id, sorts them by segment number, validates the total length, and
decodes the chunked transfer encoding. Only segmented records are shuffled.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.filesystem import Location
from rowferry.functions.columns import case_when, is_true
from rowferry.llm import warc_records
from rowferry.llm.blocks import BLOCK_BYTES, split_into_blocks, map_blocks
from rowferry.llm.expressions import clean_text_col
from rowferry.llm.joins import join_wide
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize

_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": warc_records.PAGE_ID_HEADER.lower(),
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_STRING_COLUMNS = [*_HEADER_FIELDS, "finished_file", "fault"]
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_STRING_COLUMNS, pa.string()) | {"block": pa.binary()}
)
_CAPTURE_COLUMNS = list(_HEADER_FIELDS)[:7]


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive storage options. Each file holds at most `records_per_file * segment_bytes` bytes."""

    min_revisit_bytes: int = 100
    chunk_bytes: int = 4096
    segment_bytes: int = 16 << 10
    records_per_file: int = 4096
    compression_level: int = 1

    def __post_init__(self):
        sizes = self.chunk_bytes, self.segment_bytes, self.records_per_file
        if min(sizes) < 1 or self.segment_bytes > 8 << 20:
            raise ValueError("sizes must be positive, and segment_bytes at most 8 MiB")


DEFAULT_LAYOUT = ArchiveLayout()


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    captured_at: datetime | None = None,
) -> None:
    """Write (page_id, url, html) rows to a new directory of .warc.gz files, gzipped per record.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is
    written as a response and the rest as revisit records. All rows tied for the lowest id are
    written as responses, and null ids sort last. Null html is treated as empty, and html of any
    length is supported through segmentation. A null url becomes about:blank. Other columns are
    ignored, and empty input produces an archive with no records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        clean_text_col("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    duplicate_digests = materialize(
        payloads.filter(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    original_page_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")
    )
    captures = join_wide(payloads, duplicate_digests, ["digest"], "left").select(
        "page_id", "url", "digest", original_page_id.alias("revisits"), "payload"
    )
    members = captures.mapInArrow(
        lambda batches: _build_gzip_members(batches, layout, date), "data binary"
    )

    # Spark's text writer commits files safely on any storage, but appends a separator to each row.
    # A gzip member under 16 MiB ends with a zero byte, so the separator supplies that byte.
    options = {
        "lineSep": "\0",
        "maxRecordsPerFile": layout.records_per_file,
        "compression": "none",
    }
    members.select(F.col("data").cast("string")).write.options(**options).format(
        "text"
    ).save(path)
    Location(pages.sparkSession, path).change_suffixes(".txt", ".warc.gz")


def read_captures(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read a directory of plain or gzipped archives into one row per response or revisit.

    The columns are record_type, record_id, page_id, url, captured_at, declared_digest,
    refers_to_record, payload and fault. Revisits have no payload. Corrupt data is never silently
    dropped: responses with invalid segments or framing, orphaned continuations, and the malformed
    remainder of a file each produce a row with a `fault` and no payload. A .gz file of any size
    is streamed record by record; any other file is loaded fully into memory by a single task.

    Args:
        salvage: Emit a fault and skip the rest of a .gz file that cannot be read or decompressed.
            Otherwise the task fails, so that Spark can retry after a transient storage error.
    """
    records = _read_records(spark, path, salvage)
    record_type = F.col("record_type")
    is_segment = F.col("segment").isNotNull() | is_true(record_type == "continuation")
    unsegmented = records.filter(~is_segment).select(
        *_CAPTURE_COLUMNS, "fault", "block"
    )
    blocks = unsegmented.unionByName(_reassemble_segments(records.filter(is_segment)))
    valid_response = F.when(
        (record_type == "response") & F.col("fault").isNull(), F.col("block")
    )
    decoded = map_blocks(
        blocks.withColumn("block", valid_response),
        _extract_payloads,
        "payload binary, framing string",
    )
    return decoded.select(
        *_CAPTURE_COLUMNS, "payload", F.coalesce("fault", "framing").alias("fault")
    )


def summarize_captures(captures: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type, refers_to and fault per capture.

    Sizes and SHA-256 digests are computed from the payloads as read. A revisit gets these values
    and refers_to from the response it references. A fault is reported if that response is missing,
    or if the digest does not match the hex SHA-256 declared in the record.
    """
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "digest": F.sha2("payload", 256),
    }
    metadata = materialize(
        captures.withColumns(metrics).drop("payload", "url", "captured_at")
    )
    originals = (
        metadata.filter(F.col("digest").isNotNull())
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct("page_id", *metrics)).alias("original"))
    )
    is_revisit = is_true(F.col("record_type") == "revisit")
    resolved = skew_join(
        metadata.filter(is_revisit), originals, ["refers_to_record"]
    ).withColumns({name: F.col("original")[name] for name in metrics})
    digest = F.col("digest")
    declared = F.lower("declared_digest")
    is_mismatch = declared.rlike("^sha256:[0-9a-f]{64}$") & ~declared.endswith(digest)
    faults = [
        (digest.isNull(), "no response to revisit"),
        (is_mismatch, "payload digest differs"),
    ]
    return resolved.unionByName(
        metadata.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        F.coalesce("fault", case_when(faults)).alias("fault"),
    )


def _read_records(spark: SparkSession, path: str, salvage: bool) -> DataFrame:
    """Read response, revisit and continuation records, plus a fault row for each corrupt file."""
    file = F.col("_metadata.file_path")
    piece = F.col("value").cast("binary")
    # Gzip files are not splittable, so a single task reads all of a file's pieces in order.
    reader = spark.read.option("ignoreCorruptFiles", salvage)
    streamed = reader.text(path, lineSep=warc_records.RECORD_DELIMITER.decode())
    whole_files = spark.read.text(path, wholetext=True)
    is_gzip = file.endswith(".gz")
    cols = (file.alias("file"), piece.alias("piece"))
    pieces = (
        streamed.filter(is_gzip)
        .select(*cols)
        .union(whole_files.filter(~is_gzip).select(*cols))
    )

    string_fields_ddl = ", ".join(f"{name} string" for name in _STRING_COLUMNS)
    parsed = pieces.mapInArrow(_parse_files, f"{string_fields_ddl}, block binary")
    casts = {
        n: F.col(n).try_cast("long") for n in ("page_id", "segment", "total_length")
    }
    is_capture = F.col("record_type").isin("response", "revisit", "continuation")
    finished_file = F.col("finished_file")
    staged = materialize(
        parsed.filter(is_capture | finished_file.isNotNull()).withColumns(casts)
    )
    records = staged.filter(is_capture | F.col("fault").isNotNull())
    if not salvage:
        return records
    all_files = spark.read.format("binaryFile").load(path).select(file.alias("file"))
    unread_files = all_files.join(
        staged.select(finished_file.alias("file")).dropna(), "file", "left_anti"
    )
    faults = unread_files.select(
        F.concat("file", F.lit(": no record can be read")).alias("fault")
    )
    return records.unionByName(faults, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each first segment with its deduplicated continuations, grouped by record."""
    is_continuation = F.col("record_type") == "continuation"
    sorted_segments = F.sort_array(
        F.collect_set(F.struct("segment", "total_length", _cast_to_string("block")))
    )
    continuations = segments.filter(is_continuation).groupBy(
        F.col("origin").alias("record_id")
    )
    first_segments = segments.filter(~is_continuation).select(
        *_CAPTURE_COLUMNS, "segment", _cast_to_string("block")
    )
    joined = first_segments.join(
        continuations.agg(sorted_segments.alias("tail")), "record_id", "full"
    )

    segment_numbers = F.array_prepend("tail.segment", F.col("segment"))
    is_consecutive = segment_numbers.eqNullSafe(
        F.sequence(F.lit(1), F.size(segment_numbers))
    )
    total_length = F.element_at("tail", -1)["total_length"]
    full_block = F.concat("block", F.array_join("tail.block", "")).cast("binary")
    faults = [
        (F.col("record_type").isNull(), "continuation without a first segment"),
        (total_length.isNull(), "last segment is missing"),
        (~is_consecutive, "segment numbers do not count up"),
        (F.length("whole") != total_length, "total length differs"),
    ]
    return joined.withColumn("whole", full_block).select(
        *_CAPTURE_COLUMNS,
        case_when(faults).alias("fault"),
        F.col("whole").alias("block"),
    )


def _cast_to_string(name: str) -> Column:
    """Cast a binary column to string, keeping its bytes, as `array_join` only accepts strings."""
    return F.col(name).cast("string").alias(name)


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], layout: ArchiveLayout, date: str
) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        records = []
        for page_id, url, digest, original_page_id, payload in zip(
            *block.to_pydict().values()
        ):
            headers = warc_records.build_capture_fields(page_id, url, date)
            if original_page_id is None:
                sizes = layout.chunk_bytes, layout.segment_bytes
                records += warc_records.build_response_records(
                    headers, digest, payload, *sizes
                )
            else:
                records.append(
                    warc_records.build_revisit_record(headers, digest, original_page_id)
                )
        if max(map(len, records)) >> 24:
            raise ValueError("a url is too long for a record of under 16 MiB")
        members = [
            zlib.compress(r, layout.compression_level, wbits=31)[:-1] for r in records
        ]
        yield pa.record_batch([pa.array(members, pa.binary())], names=["data"])


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per record, plus an end-of-file marker row with the path and any parse error."""
    pieces = (
        row
        for block in split_into_blocks(batches)
        for row in zip(*block.to_pydict().values())
    )
    rows, buffered_bytes = [], 0
    for file, file_pieces in groupby(pieces, itemgetter(0)):
        fault = None
        try:
            for fields, block in warc_records.parse_archive(
                piece for _, piece in file_pieces
            ):
                rows.append(
                    (*map(fields.get, _HEADER_FIELDS.values()), None, None, block)
                )
                buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except warc_records.MalformedRecordError as error:
            fault = f"{file}: {error}"
        rows.append((*[None] * len(_HEADER_FIELDS), file, fault, None))
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _extract_payloads(blocks: pa.Array) -> list:
    def try_extract_payload(block: bytes | None) -> tuple[bytes | None, str | None]:
        try:
            return (
                None if block is None else warc_records.extract_http_payload(block)
            ), None
        except warc_records.MalformedRecordError as error:
            return None, str(error)

    return list(zip(*map(try_extract_payload, blocks.to_pylist())))
