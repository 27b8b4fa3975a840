"""Read CSV logs uploaded by handsets.

Uploads are often concatenated files with repeated headers, and truncated lines are common. Parsing line by line
limits an unbalanced quote to one record rather than the rest of the file, and keeps files of any size splittable
across tasks. Each file is parsed using the header on its first line. If that line is not a header, or is only a
truncated prefix of the declared header, it is treated as a record and the file uses the declared layout.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.text import is_all_spaces
from signalmill.operators.joins import lookup_join
from signalmill.operators.ordered import BLOCK, with_running_total
from signalmill.operators.reshape import column_named
from signalmill.schemas import LOG_COLUMNS, LOG_HEADER, NULL_TOKENS, PUBLISHED_COLUMNS
from signalmill.session import materialize
from signalmill.sources.file_streams import file_stream

# CR is a line terminator only as part of CRLF; a bare CR is field data.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Minimum number of log column names in a header. A record may match one by chance, e.g. the provider "network".
HEADER_NAMES = 3
# Spark's CSV parser fails on a line with more fields than this.
PARSER_FIELDS = 20_480
FIELD = r'(?:"[^"]*+")*+[^,]*+'
BYTE_ORDER_MARK = "\ufeff"


def _as_lines(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias(BLOCK),
        line_without_cr.alias("line_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``(file_id, BLOCK, line_text)``. The path must exist.

    ``file_id`` is the file URI, and ``BLOCK`` is the starting byte offset of the input split containing the line.
    """
    return _as_lines(spark.read.format("text").options(**TEXT_OPTIONS).load(path))


def stream_lines(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """Streaming version of :func:`read_lines`. Reads each new file once, about ``batch_bytes`` per micro-batch."""
    reader = file_stream(spark, "value STRING").options(
        maxBytesPerTrigger=batch_bytes, **TEXT_OPTIONS
    )
    return _as_lines(reader.format("text").load(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``(file_id, line_no, line_text)`` for jobs that depend on line order.

    Lines are numbered within each input split, then offset by the line count of the preceding splits.
    """
    lines_df = read_lines(spark, path).withColumn(
        "read_order", F.monotonically_increasing_id()
    )
    numbered_df = with_running_total(
        materialize(lines_df), ["file_id"], ["read_order"], F.lit(1)
    )
    return numbered_df.select(
        "file_id", (F.col("weight_before") + 1).alias("line_no"), "line_text"
    )


def _parse_header_names(header: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.ltrim(header, F.lit(BYTE_ORDER_MARK)), F.lit(",")),
        F.lit(f"({FIELD}),"),
    )
    return F.transform(fields, lambda field: F.btrim(field, F.lit('"')))


def _may_be_alternate_header(declared_header: str) -> Column:
    """Build a cheap prefilter that matches every header except the declared one, complete or truncated."""
    line = F.col("line_text")
    is_declared = F.lit(declared_header).startswith(line) & (
        line != ",".join(PUBLISHED_COLUMNS)
    )
    return (
        sum(line.contains(name).cast("int") for name in LOG_COLUMNS) >= HEADER_NAMES
    ) & ~is_declared


def _find_alternate_headers(df: DataFrame, declared_header: str) -> DataFrame:
    """Return ``(file_id, header, names)`` for files that start with a header other than the declared one.

    Lines that fail the prefilter are aggregated to one row per split before the shuffle and are never parsed.
    """
    block, order = (
        (F.lit(0), "line_no")
        if "line_no" in df.columns
        else (BLOCK, F.monotonically_increasing_id())
    )
    return (
        df.select(
            "file_id",
            block,
            order,
            F.when(_may_be_alternate_header(declared_header), F.col("line_text")),
        )
        .toDF("file_id", "block", "order", "header")
        .groupBy("file_id", "block", "header")
        .agg(F.min("order").alias("order"))
        .groupBy("file_id")
        .agg(F.min_by("header", F.struct("block", "order")).alias("header"))
        .withColumn("names", _parse_header_names(F.col("header")))
        .filter(
            F.size(F.array_intersect("names", F.lit(list(LOG_COLUMNS)))) >= HEADER_NAMES
        )
    )


def apply_null_tokens(
    df: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
    columns: Sequence[str] = LOG_COLUMNS,
) -> DataFrame:
    """Replace values that match any of ``null_tokens`` with null."""
    cols_by_name = {name: column_named(name) for name in columns if null_tokens}
    return df.withColumns(
        {
            name: F.when(~col.isin(*null_tokens), col)
            for name, col in cols_by_name.items()
        }
    )


def _with_cells(df: DataFrame, num_fields: int) -> DataFrame:
    """Replace ``line_text`` with ``_cells``, an array of its first ``num_fields`` fields."""
    line = F.col("line_text")
    first_fields = F.regexp_substr(line, F.lit(rf"\A(?:{FIELD},){{{num_fields}}}+"))
    truncated_line = F.coalesce(
        F.when(F.octet_length(line) >= PARSER_FIELDS, first_fields), line
    )
    options = {"escape": '"', "maxColumns": str(PARSER_FIELDS + num_fields)}
    fields = F.from_csv(
        truncated_line, ", ".join(f"c{i} STRING" for i in range(num_fields)), options
    )
    # explode() blocks predicate pushdown, so downstream filters on the fields do not re-parse the line.
    parsed_df = df.withColumn("_cells", F.explode(F.array(fields))).drop(
        "line_text", BLOCK
    )
    return parsed_df.withColumn(
        "_cells", F.array(*(F.col(f"_cells.c{i}") for i in range(num_fields)))
    )


def parse_lines(
    df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS, header: str = LOG_HEADER
) -> DataFrame:
    """Replace ``line_text`` with one string column per field of ``header``, which applies to all lines.

    Header lines and blank lines are skipped wherever they occur. Empty and missing fields are null, extra
    fields are dropped, and values are not trimmed or cast.
    """
    line = F.col("line_text")
    columns = next(csv.reader([header]))
    records_df = _with_cells(
        df.filter(~is_all_spaces(line) & (line != header)), len(columns)
    )
    parsed_df = records_df.withColumns(
        {name: F.col("_cells")[i] for i, name in enumerate(columns)}
    )
    return apply_null_tokens(parsed_df.drop("_cells"), null_tokens, columns)


def _extra_column_names(
    headers_df: DataFrame, reserved_names: Sequence[str]
) -> list[str]:
    """Return header columns not in ``reserved_names``, deduplicated ignoring case because Spark is case-insensitive."""
    grouped_names = headers_df.select(F.explode("names").alias("name")).groupBy(
        F.lower("name").alias("folded")
    )
    extra_df = grouped_names.agg(F.min("name").alias("name")).filter(
        ~F.col("folded").isin("", *reserved_names)
    )
    return sorted(row.name for row in extra_df.collect())


def parse_files(
    df: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
    header: str = LOG_HEADER,
    all_columns: bool = False,
) -> DataFrame:
    """Parse lines like :func:`parse_lines`, but using each file's own header.

    ``df`` must contain complete files, from :func:`read_lines` or :func:`read_numbered_lines`. Returns the log columns
    and ``lacks_column``, which flags records whose file is missing a column required for messages. ``all_columns``
    also includes extra columns found in any file. ``header`` is the default layout for files without a header.
    """
    if header == LOG_HEADER and df.filter(_may_be_alternate_header(header)).isEmpty():
        return parse_lines(df, null_tokens).withColumn("lacks_column", F.lit(False))
    headers_df = materialize(_find_alternate_headers(df, header))
    meta_cols = df.drop("line_text", BLOCK).columns
    max_fields = headers_df.agg(F.max(F.size("names"))).first()[0]
    extra_cols = (
        _extra_column_names(headers_df, [*meta_cols, *LOG_COLUMNS, "lacks_column"])
        if all_columns
        else []
    )
    columns = [*LOG_COLUMNS, *extra_cols]
    declared_cols = next(csv.reader([header]))

    def build_layout(names: Column) -> Column:
        indices = F.array(
            *(F.array_position(names, name).cast("int") - 1 for name in columns)
        )
        missing_cols = F.array_except(F.lit(list(PUBLISHED_COLUMNS)), names)
        return F.struct(
            indices.alias("places"), (F.size(missing_cols) > 0).alias("lacks_column")
        )

    line = F.col("line_text")
    layouts_df = headers_df.select(
        "file_id", "header", build_layout(F.col("names")).alias("layout")
    )
    records_df = (
        lookup_join(df, layouts_df, ["file_id"], "left")
        .filter(
            ~is_all_spaces(line) & (line != header) & ~line.eqNullSafe(F.col("header"))
        )
        .withColumn("layout", F.coalesce("layout", build_layout(F.lit(declared_cols))))
    )
    fields = (
        F.get("_cells", F.col("layout.places")[i]).alias(name)
        for i, name in enumerate(columns)
    )
    parsed_df = _with_cells(
        records_df, max(max_fields or 0, len(declared_cols))
    ).select(*meta_cols, *fields, "layout.lacks_column")
    return apply_null_tokens(parsed_df, null_tokens, columns)


def csv_scan(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read CSV logs with all columns as strings, preserving leading zeros in postal codes.

    Columns missing from a file are null for that file's records.
    """
    return parse_files(read_lines(spark, path), null_tokens, all_columns=True).drop(
        "file_id", "lacks_column"
    )
