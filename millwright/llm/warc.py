"""Read and write WARC archives (ISO 28500) using Spark's built-in file sources.

The reader splits uncompressed files of any size across tasks. Each task splits its bytes into *fragments* at
every line that starts with the magic string, and emits the next record's offset according to each fragment's
header. Only fragments reachable from the start of the file begin a record; the others are part of a payload.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

from millwright.llm.arrays import lengths_to_offsets, find_run_boundaries
from millwright.llm.columns import MAX_ID, coalesce_to_empty
from millwright.llm.record_chains import mark_reachable
from millwright.llm.workspace import workspace
from millwright.sources.scratch import stage

MAGIC = "WARC/1."
DELIMITER = f"\n{MAGIC}"
CRLF = "\r\n"
BLANK_LINE = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100


class CorruptArchiveError(ValueError):
    """Raised when the record chain does not span a file from start to end."""


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new directory, one archive per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id becomes
    a response record and the rest become revisit records with no payload. The id is stored in the
    `X-Page-ID` header.

    Null `html` is written as an empty payload, and payloads are never truncated. The header for a null URL
    or id is omitted, and line breaks in URLs are percent-encoded. Null ids sort last. Rows tied on the
    smallest id are distinguished by URL, and exact duplicate rows produce identical records. Empty input
    produces an empty archive. Other columns are ignored. Spark names the files `part-*.txt`.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col("page_id").cast("long"), "url", coalesce_to_empty("html").alias("html")
    )
    df = df.withColumn("digest", sha2("html", 256))
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    df = df.withColumn("record_id", record_id)
    first_id = F.min(struct(coalesce("page_id", lit(MAX_ID)), "record_id"))[
        "record_id"
    ].alias("first")
    with workspace(pages.sparkSession) as work:
        duplicates = work.summarise(
            df.where(octet_length("html") >= min_revisit_bytes),
            "digest",
            first_id,
            larger_than=1,
        )
        df = duplicates.attach(df, "record_id", "left").withColumn(
            "refers_to", nullif("first", "record_id")
        )
        df.select(_format_record(date)).write.text(folder, lineSep=BLANK_LINE)


def read_warc(
    spark: SparkSession, path: str, stop_at_damage: bool = False
) -> DataFrame:
    """Read WARC archives into one row per record.

    Returns `file`, `offset`, `record_type`, `record_id`, `refers_to`, `page_id`, `url` and `payload`.
    The payload is the record's content block without any HTTP headers. A broken record chain raises
    `CorruptArchiveError` unless `stop_at_damage` is set, in which case the file's records before the
    corruption are returned. Empty files produce no rows.

    Files named `*.gz` are decompressed, whether gzipped as a whole or per record as crawlers do. Each is
    streamed by a single task, and its offsets refer to uncompressed bytes.
    """
    fragments = spark.read.text(path, lineSep=DELIMITER).selectExpr(
        "_metadata.file_path AS file",
        "if(endswith(_metadata.file_name, '.gz'), NULL, _metadata.file_size) AS file_size",
        "_metadata.file_block_start AS split",
        f"octet_length(value) + {len(DELIMITER)}L AS size",
        "binary(value) AS data",
    )
    splits, incomplete = _verify_fragments(fragments, stop_at_damage)
    with_offsets = (
        _with_local_offset(fragments.drop("file_size"))
        .join(splits, ["file", "split"])
        .withColumn("at", _fragment_offset())
    )
    parts = with_offsets.join(incomplete.where("record IS NOT NULL"), ["file", "at"])
    sorted_parts = sort_array(
        collect_list(struct("at", col("data").cast("string").alias("text")))
    )
    reassembled = parts.groupBy("file", "record").agg(
        array_join(sorted_parts["text"], DELIMITER).cast("binary")
    )
    return _parsed(
        with_offsets.join(incomplete, ["file", "at"], "left_anti")
        .select("file", "at", "data")
        .union(reassembled)
    )


def payload_index(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `payload_bytes`, `payload_digest` (SHA-256), `record_type` and `refers_to`.

    Size and digest are computed from the payload as read. A revisit record takes both from the record it
    references, with that record's page id in `refers_to`. All three are null if that record is not in the input.
    """
    size = length("payload").cast("long")
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_info = struct(
        "page_id",
        size.alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    source_id = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    with workspace(records.sparkSession) as work:
        df = records.select(
            "page_id",
            "record_type",
            source_id.alias("source"),
            when(~is_revisit, payload_info).alias("own"),
        )
        df = work.stage(df)
        revisited = work.summarise(
            df, "source", F.min("own").alias("original"), larger_than=1
        )
        payload = when(is_revisit, col("original")).otherwise(col("own"))
        return stage(
            revisited.attach(df, "page_id", "left").select(
                "page_id",
                *[
                    payload[name].alias(name)
                    for name in ("payload_bytes", "payload_digest")
                ],
                "record_type",
                when(is_revisit, payload["page_id"]).alias("refers_to"),
            )
        )


def _format_record(date: str) -> Column:
    is_revisit = col("refers_to").isNotNull()
    http_prefix = CRLF.join(
        [
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: ",
        ]
    )
    http_headers = concat(
        lit(http_prefix), octet_length("html").cast("string"), lit(BLANK_LINE)
    )
    body = when(is_revisit, "").otherwise(col("html"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": regexp_replace(
            regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "X-Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws(CRLF, lit(f"{MAGIC}1"), *lines), lit(BLANK_LINE), http_headers, body
    )


def _verify_fragments(
    fragments: DataFrame, stop_at_damage: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the split offsets and the fragments that are not complete records, each with its parent `record`."""
    headers = col("head")
    declared_size = (
        octet_length(headers)
        + _content_length(headers)
        + 2 * len(BLANK_LINE)
        + len(MAGIC)
    )
    # If a content block starts with the magic string, the delimiter consumes the header's last newline, so restore it.
    metadata = fragments.withColumn(
        "head", _extract_headers(concat("data", lit(b"\n")))
    ).select(
        "file",
        "file_size",
        "split",
        "size",
        declared_size.alias("claimed"),
        headers.startswith(MAGIC).alias("has_magic"),
    )
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with workspace(fragments.sparkSession) as work:
        metadata = work.stage(_with_local_offset(metadata))
        base_offset = coalesce(
            F.sum(F.sum("size")).over(preceding_splits), lit(0)
        ) - len(MAGIC)
        # A compressed file is a single split, so its uncompressed size can be derived from its fragments.
        file_end = coalesce(F.max("file_size"), F.sum("size") - len(DELIMITER))
        splits = stage(
            metadata.groupBy("file", "split").agg(
                base_offset.alias("base"), file_end.alias("file_end")
            )
        )
        candidates = metadata.join(splits, ["file", "split"]).withColumn(
            "at", _fragment_offset()
        )
        candidates = candidates.selectExpr(
            *[
                "file",
                "split",
                "at",
                "least(base + local + size, file_end) - at AS size",
            ],
            "if(at > 0 OR has_magic, base + local + claimed, NULL) AS successor",
        )
        marked = mark_reachable(work, candidates)

        record = when(col("reached"), struct("at", "successor"))
        carryover = marked.groupBy("file", "split").agg(
            F.max(F.max(record)).over(preceding_splits).alias("carried")
        )
        parent = coalesce(
            F.max(record).over(Window.partitionBy("file", "split").orderBy("at")),
            "carried",
        )
        with_parent = marked.join(carryover, ["file", "split"]).withColumn(
            "owner", parent
        )
        parts = work.stage(
            with_parent.where("NOT (reached AND at + size <=> successor)")
        )
        is_intact = expr("max(at + size) <=> owner.successor")
        parents = parts.groupBy("file", "owner").agg(is_intact.alias("intact"))
        parents, corrupt_file = work.measure(
            parents, F.min(when(~col("intact"), col("file")))
        )
        if corrupt_file and not stop_at_damage:
            raise CorruptArchiveError(corrupt_file)
        parts = parts.join(parents.where("intact"), ["file", "owner"], "left")
        return splits, stage(
            parts.selectExpr("file", "at", "if(intact, owner.at, NULL) AS record")
        )


def _fragment_offset() -> Column:
    """Return the file offset of a fragment's magic string.

    A file's first fragment has no preceding delimiter, so it retains its magic string.
    """
    return greatest(col("base") + col("local"), lit(0))


def _with_local_offset(fragments: DataFrame) -> DataFrame:
    """Add `local`, each fragment's offset within its split. Relies on one task reading the whole split in order."""

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_read = {}
        for batch in batches:
            files = batch["file"].dictionary_encode().indices.to_numpy()
            splits = batch["split"].to_numpy()
            local_offsets = np.empty(len(batch), np.int64)
            for start, end in pairwise(find_run_boundaries(files, splits)):
                split_key = batch["file"][start].as_py(), splits[start]
                offsets = bytes_read.get(split_key, 0) + lengths_to_offsets(
                    batch["size"].to_numpy()[start:end]
                )
                local_offsets[start:end], bytes_read[split_key] = (
                    offsets[:-1],
                    offsets[-1],
                )
            yield batch.append_column("local", pa.array(local_offsets))

    return fragments.mapInArrow(
        add_offsets, f"{fragments.schema.toNullable().toDDL()}, local long"
    )


def _parsed(records: DataFrame) -> DataFrame:
    headers, block = col("head"), col("block")
    content = substring(
        "data",
        octet_length(headers) + len(BLANK_LINE) + 1,
        _content_length(headers).cast("int"),
    )
    records = records.withColumn("head", _extract_headers(col("data"))).withColumn(
        "block", content
    )
    is_http = _extract_header_field(headers, "Content-Type").startswith(
        "application/http"
    )
    payload_start = when(
        is_http, octet_length(_extract_headers(block)) + len(BLANK_LINE)
    ).otherwise(0)
    return records.select(
        "file",
        col("at").alias("offset"),
        _extract_header_field(headers, "WARC-Type").alias("record_type"),
        _extract_header_field(headers, "WARC-Record-ID").alias("record_id"),
        _extract_header_field(headers, "WARC-Refers-To").alias("refers_to"),
        _extract_header_field(headers, "X-Page-ID").try_cast("long").alias("page_id"),
        _extract_header_field(headers, "WARC-Target-URI").alias("url"),
        substr(block, payload_start + 1).alias("payload"),
    )


def _extract_headers(message: Column) -> Column:
    return substring_index(message.cast("string"), BLANK_LINE, 1)


def _content_length(headers: Column) -> Column:
    return _extract_header_field(headers, "Content-Length", r"\d{1,15}").cast("long")


def _extract_header_field(
    headers: Column, name: str, value_pattern: str = r"[^\r\n]*"
) -> Column:
    return nullif(
        regexp_extract(headers, rf"(?i)\r\n{name}:[ \t]*({value_pattern})", 1), lit("")
    )
