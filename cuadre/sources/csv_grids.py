"""Read CSV exports of spreadsheets as untyped grids, preserving each record's row index.

Spark's CSV reader skips empty lines, does not expose row numbers, and reads each file in a single task
in multiline mode. The files are therefore read as plain text, which Spark can split into blocks.
Quotes inside cells are escaped by doubling (RFC 4180), so a line starts a record if and only if an even
number of quotes precedes it. Record starts are counted per block for both parities; a running sum over
a file's blocks then gives each block's starting parity and record offset.

Data is never silently truncated or merged: misplaced quotes and extra cells raise an error with the file and row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.money import coalesce_zero
from cuadre.sources.schemas import CELL_COLUMNS
from cuadre.sources.workspace import materialize

CELL_SCHEMA = ", ".join(f"{cell} string" for cell in CELL_COLUMNS)
# Larger than any spreadsheet row. A record above this limit means stray quotes have merged several records.
MAX_RECORD_BYTES = 16 << 20


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as one row per line: `file`, `block`, `order` within the block, and `text`."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("text"),
    )


def _count_within_blocks(lines_df: DataFrame) -> DataFrame:
    """Add quote parities and running counts, computed within each block.

    `odd` is the parity of the line's quote count and `odd_before` is that of the preceding lines. `line` is
    the running line count, and `odd_starts` is the running count of lines preceded by an odd number of quotes.
    """
    quote_count = F.octet_length("text") - F.octet_length(
        F.replace(F.col("text"), F.lit('"'))
    )
    window = (
        Window.partitionBy("file", "block")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines_df.withColumn("odd", quote_count % 2)
        .withColumns(
            {
                "line": F.count("*").over(window),
                "odd_before": (F.sum("odd").over(window) - F.col("odd")) % 2,
            }
        )
        .withColumn("odd_starts", F.sum("odd_before").over(window))
        .drop("order")
    )


def _count_record_starts() -> Column:
    return F.when(F.col("in_quotes") == 1, F.col("odd_starts")).otherwise(
        F.col("line") - F.col("odd_starts")
    )


def _compute_block_offsets(counts_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (`in_quotes`) and the number of records that start `before` it."""
    file_window = Window.partitionBy("file").orderBy("block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts_df.groupBy("file", "block")
        .agg(
            F.sum("odd").alias("odd"),
            F.max("line").alias("line"),
            F.max("odd_starts").alias("odd_starts"),
        )
        .withColumn("in_quotes", coalesce_zero(F.sum("odd").over(preceding)) % 2)
        .select(
            "file",
            "block",
            "in_quotes",
            coalesce_zero(F.sum(_count_record_starts()).over(preceding)).alias(
                "before"
            ),
        )
    )


def _escape_separator(separator: str) -> str:
    if len(separator) != 1:
        raise ValueError("the separator must be one character")
    return rf"\x{{{ord(separator):x}}}"


def _cell_pattern(separator: str) -> str:
    return f'(?:(?:"[^"]*+")++|[^"{_escape_separator(separator)}]*+)'


def _validate_quoting(indexed_df: DataFrame, separator: str) -> None:
    """Raise ValueError for the first record with malformed quoting. Lines are checked before being concatenated."""
    starts_in_quotes = F.col("odd_before") != F.col("in_quotes")
    ends_in_quotes = starts_in_quotes != (F.col("odd") == 1)
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "text", F.when(ends_in_quotes, '"')
    )
    cell_re = _cell_pattern(separator)
    is_valid = balanced_line.rlike(
        rf"\A{cell_re}(?:{_escape_separator(separator)}{cell_re})*+\r*\z"
    )
    error_message = (
        F.when(~F.every("is_sound"), "a quote is out of place")
        .when(F.sum("odd") % 2 == 1, "a quote is never closed")
        .when(
            F.sum(F.octet_length("text") + 1) > MAX_RECORD_BYTES,
            "a quoted cell is implausibly long",
        )
    )
    candidates_df = indexed_df.withColumn("is_sound", is_valid).filter(
        starts_in_quotes | ends_in_quotes | ~F.col("is_sound")
    )
    errors_df = (
        candidates_df.groupBy("file", "row_idx")
        .agg(error_message.alias("problem"))
        .dropna()
    )
    if error := errors_df.orderBy("file", "row_idx").first():
        raise ValueError(f"{error.problem} in {error.file}, row_idx {error.row_idx}")


def number_records(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Assemble lines into records with `file`, zero-based `row_idx` and `text`. Raise on malformed quoting.

    The lines are materialized because a second scan could produce different block boundaries.
    """
    counts_df = materialize(_count_within_blocks(lines_df), "csv-lines")
    indexed_df = counts_df.join(
        materialize(_compute_block_offsets(counts_df), "csv-blocks"), ["file", "block"]
    ).withColumn("row_idx", F.col("before") + _count_record_starts() - 1)
    _validate_quoting(indexed_df, separator)
    is_single_line = (F.col("odd_before") == F.col("in_quotes")) & (F.col("odd") == 0)
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line", "text")))["text"], "\n"
    )
    multiline_df = (
        indexed_df.filter(~is_single_line)
        .groupBy("file", "row_idx")
        .agg(text.alias("text"))
    )
    return (
        indexed_df.filter(is_single_line)
        .select(multiline_df.columns)
        .union(multiline_df)
    )


def parse_records(records_df: DataFrame, separator: str = ",") -> DataFrame:
    """Parse records into string cells. Empty and missing cells become null; all others are preserved verbatim.

    A record with non-empty cells beyond the last column raises an error.
    """
    cell_re = _cell_pattern(separator)
    sep_re = _escape_separator(separator)
    text = F.rtrim("text", F.lit("\r"))
    fits_schema = text.rlike(
        rf'\A{cell_re}(?:{sep_re}{cell_re}){{0,{len(CELL_COLUMNS) - 1}}}+(?:{sep_re}(?:"")?)*+\z'
    )
    width_error = F.raise_error(
        F.format_string(
            f"more than {len(CELL_COLUMNS)} cells in %s, row_idx %d", "file", "row_idx"
        )
    )
    cells = F.from_csv(
        F.when(fits_schema, text).otherwise(width_error),
        CELL_SCHEMA,
        {"sep": separator, "escape": '"'},
    )
    return records_df.select("file", "row_idx", cells.alias("cells")).select(
        "file", "row_idx", "cells.*"
    )


def read_csv_grids(spark: SparkSession, folder: str, separator: str = ",") -> DataFrame:
    """Read the UTF-8 CSV files under a folder as one row per record: `file`, `row_idx` and the cell columns."""
    return parse_records(
        number_records(read_lines(spark, folder), separator), separator
    )
