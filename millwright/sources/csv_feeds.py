"""CSV ingestion: complete feeds for full loads, and small files for incremental loads.

A feed is read as text lines, which Spark can split across tasks at any file size. Multiline records
(those with a quoted line break) are reassembled, and each record is then passed to Spark's CSV parser.
The same input therefore produces the same rows regardless of file or cluster size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    current_timestamp,
    element_at,
    expr,
    from_csv,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    raise_error,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from millwright.functions import csv_text
from millwright.operators.joins import lookup_join, union_by_name
from millwright.operators.series import Series
from millwright.schemas import TEXT, Feed
from millwright.session import use_utc
from millwright.sources.scratch import stage

# RFC 4180 quoting: backslashes are literal and whitespace is part of the field.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Reassembling records is cheap, so slicing a file across tasks only pays off above roughly this many lines.
MIN_SLICE_LINES = 200_000


class FeedHeaderError(ValueError):
    """Raised when a feed's CSV headers do not match its declared columns."""


@dataclass(frozen=True)
class CsvSource:
    """A folder containing the four feeds, where `<feed>.csv` is a file with a header or a folder of such files.

    Lines end in LF or CRLF. Set `stamped` to False if the files have no `received_at` column; it then
    defaults to the load time. A feed with more than `max_headers` distinct headers is rejected.
    """

    folder: str
    stamped: bool = True
    max_headers: int = 64

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed with its declared schema, matching columns by name per file and appending extras as strings.

        Empty lines and repeated headers are skipped. A missing column or a malformed row fails the read.
        """
        use_utc(spark)
        lines = spark.read.text(self._path(feed), lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line",
            "value AS text",
        )
        files = _inspect_files(lines, feed)
        headers = (
            files.groupBy("header")
            .agg(bool_or("torn"), _parse_header(col("header")))
            .take(self.max_headers + 1)
        )
        if len(headers) > self.max_headers:
            raise FeedHeaderError(
                f"{feed.file_name} has more than {self.max_headers} different headers"
            )
        records = (
            _reassemble_records(lines)
            if any(has_multiline for _, has_multiline, _ in headers)
            else lines
        )
        records = records.withColumn("text", _strip_carriage_return(col("text")))

        def parse_with_header(header: str, names: list[str]) -> DataFrame:
            matching_files = files.where(col("header") == header).select("file")
            df = (
                records
                if len(headers) < 2
                else lookup_join(
                    records, stage(matching_files), ["file"], "text", "left_semi"
                )
            )
            return self._parsed(
                df.where(~col("text").isin("", header)), names or [], feed
            )

        return union_by_name(
            parse_with_header(header, names)
            for header, _, names in headers or [("", False, feed.raw.names)]
        )

    def read_inferred(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed with schema inference, for initial exploration. Each file is read by a single task."""
        use_utc(spark)
        return spark.read.csv(
            self._path(feed),
            header=True,
            inferSchema=True,
            multiLine=True,
            **_CSV_DIALECT,
        )

    def write(self, df: DataFrame, feed: Feed, gzipped: bool = False) -> None:
        """Write `df` as this feed. All values except empty strings round-trip through `read`.

        Each task writes one file. A `gzipped` file is much smaller but not splittable, so a single task reads it.
        """
        writer = df.write.options(**_FAST_GZIP_OPTIONS) if gzipped else df.write
        writer.csv(
            self._path(feed),
            header=True,
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            **_CSV_DIALECT,
        )

    def _parsed(
        self, records: DataFrame, column_names: list[str], feed: Feed
    ) -> DataFrame:
        required = feed.raw.names if self.stamped else feed.source_columns
        if not set(required) <= set(column_names) or len(
            set(column_names) - {""}
        ) < len(column_names):
            raise FeedHeaderError(
                f"a header of {feed.file_name} has {column_names}; it needs each of {required} once"
            )
        types = [
            feed.raw[name].dataType if name in required else TEXT
            for name in column_names
        ]
        schema_ddl = ", ".join(
            f"cell_{index} {data_type.simpleString()}"
            for index, data_type in enumerate(types)
        )
        parsed_df = records.select(
            from_csv("text", schema_ddl, {**_CSV_DIALECT, "mode": "FAILFAST"}).alias(
                "cells"
            )
        )
        columns = dict.fromkeys(feed.raw.names, current_timestamp())
        columns |= {
            name: col(f"cells.cell_{index}") for index, name in enumerate(column_names)
        }
        return parsed_df.select(
            [column.alias(name) for name, column in columns.items()]
        )

    def _path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.file_name}"


def read_landing_folder(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read `<folder>/<feed>/*.csv` as one landing row per file. A file redelivered later gets a new id."""
    files = reader.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    path_parts = split("path", "/")
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        element_at(path_parts, -2).alias("feed"),
        element_at(path_parts, -1).alias("file_name"),
        col("content").cast("string").alias("csv_text"),
        col("modificationTime").alias("received_at"),
    )


def _inspect_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's `header` (first line, or null if it lacks the feed's key) and multiline flag, `torn`."""
    text = col("text")
    header = when(lower(text).contains(feed.key), _strip_carriage_return(text)).alias(
        "header"
    )
    candidates = lines.where(~text.isin("", "\r")).groupBy("file", "split", header)
    candidates = candidates.agg(
        F.min("line").alias("line"),
        bool_or(csv_text.has_unclosed_quote(text)).alias("torn"),
    )
    first_header = min_by("header", struct("split", "line"))
    return candidates.groupBy("file").agg(
        first_header.alias("header"), bool_or("torn").alias("torn")
    )


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into complete CSV records. A large file is sliced across tasks like any skewed series.

    Each line preserves the quote state (inside or outside quotes), toggles it, or sets it unconditionally.
    A line's initial state is therefore the last state set, flipped once for each toggle since.
    """
    text = col("text")
    from_outside, from_inside = (
        csv_text.has_unclosed_quote(concat(lit(prefix), text)) for prefix in ("", '"')
    )
    lines = stage(
        lines.withColumns({"from_outside": from_outside, "from_inside": from_inside})
    )
    toggle = expr("int(from_outside AND NOT from_inside)")
    numbered_lines = (
        Series.of(lines, "file", ["split", "line"], MIN_SLICE_LINES)
        .running_sum(swaps=toggle)
        .previous(
            last_set=expr(
                "IF(from_outside = from_inside, int(from_inside) + swaps, NULL)"
            )
        )
        .running_sum(record=1 - (zeroifnull("last_set") + col("swaps") - toggle) % 2)
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    records = numbered_lines.rows.groupBy("file", "record").agg(
        array_join(sorted_lines["text"], "\n").alias("text")
    )
    quote_error = raise_error(
        concat(lit("MALFORMED_RECORD: a quote is never closed in "), "file")
    )
    return records.withColumn(
        "text", when(csv_text.has_unclosed_quote(text), quote_error).otherwise(text)
    )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), substr(text, lit(1), length(text) - 1)).otherwise(
        text
    )


def _parse_header(header: Column) -> Column:
    return csv_text.parse_header(ltrim(header, lit(csv_text.BYTE_ORDER_MARK)))
