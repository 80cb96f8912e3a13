"""Parse raw spreadsheet grids into named columns, for any number of workbooks at once.

A grid has one row per sheet row, with its workbook (`libro`), row index (`row_idx`) and `cells`.
Column layouts vary by workbook, so they are stored as data and joined to the rows.
Representing them as schemas would require one job per workbook.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import quoted, string_array_literal
from cuadre.functions.text import snake_case
from cuadre.operators.joins import skew_join
from cuadre.sources.schemas import CELL_COLUMNS

# Placeholders that exporters write for empty header cells, and the default name for those columns.
EMPTY_HEADINGS = ("None", "nan", "null")
UNNAMED_COLUMN = "col"


def sheet_grid(
    sheets: DataFrame, sheet: str, width: int = len(CELL_COLUMNS)
) -> DataFrame:
    """Return the grid for one sheet type, keeping the first `width` cells of each row."""
    rows = sheets.filter(F.col("hoja") == sheet)
    return rows.selectExpr(
        "libro", "row_idx", f"array({', '.join(CELL_COLUMNS[:width])}) AS cells"
    )


def discover_headers(
    grid: DataFrame, keywords: Sequence[str], max_rows: int = 20, min_hits: int = 2
) -> DataFrame:
    """Return `header_row` and `headings` for each workbook's first row matching at least `min_hits` keywords.

    Only the first `max_rows` rows are searched. Keywords must be uppercase and match substrings of a single cell.
    """
    top_rows = grid.filter(F.col("row_idx") < max_rows).withColumn(
        "text", F.upper(F.array_join("cells", "\n"))
    )
    num_hits = sum(F.col("text").contains(keyword).cast("int") for keyword in keywords)
    return (
        top_rows.filter(num_hits >= min_hits)
        .groupBy("libro")
        .agg(
            F.min("row_idx").alias("header_row"),
            F.min_by("cells", "row_idx").alias("headings"),
        )
    )


def fixed_headers(grid: DataFrame, header_row: int) -> DataFrame:
    """Return `header_row` and `headings` at a fixed row index, for each workbook that has that row."""
    return grid.filter(F.col("row_idx") == header_row).toDF(
        "libro", "header_row", "headings"
    )


def resolve_workbook_layouts(
    grid: DataFrame, headers: DataFrame, expected_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return one row per workbook with the expected columns' positions, including workbooks with no header.

    `places` holds each expected column's cell index, or -1 if absent; duplicate headings resolve to the leftmost.
    `missing_columns` lists the absent columns, and `loadable` indicates whether `key_col` is present.
    """
    normalized_headers = headers.select(
        "libro", "header_row", F.transform("headings", snake_case).alias("names")
    )
    names = F.coalesce("names", F.array())
    return (
        grid.select("libro")
        .distinct()
        .join(normalized_headers, "libro", "left")
        .select(
            "libro",
            "header_row",
            F.array_join(
                F.array_except(string_array_literal(sorted(expected_cols)), names), ","
            ).alias("missing_columns"),
            (F.array_position(names, key_col) > 0).alias("loadable"),
            F.transform(
                string_array_literal(expected_cols),
                lambda name: F.array_position(names, name).cast("int") - 1,
            ).alias("places"),
        )
    )


def extract_data_rows(
    grid: DataFrame, layouts: DataFrame, names_by_index: Mapping[int, str]
) -> DataFrame:
    """Extract the rows below each header as strings; `names_by_index` maps indices in `places` to output columns.

    Pass materialized layouts so that Spark knows their size and can broadcast them when they are
    small enough, which avoids shuffling the wide rows.
    """
    cell_indices = F.expr(
        f"array({', '.join(f'places[{index}]' for index in names_by_index)})"
    )
    projected_layouts = layouts.select(
        "libro", "header_row", cell_indices.alias("places")
    )
    data_rows = skew_join(grid, projected_layouts, "libro", "inner").filter(
        "row_idx > header_row"
    )
    # Select all cells in one transform. Per-column expressions generate a method too large for the JVM to compile.
    selected_cells = data_rows.selectExpr(
        "libro", "row_idx", "transform(places, place -> get(cells, place)) AS picked"
    )
    columns = [
        f"get(picked, {index}) AS {quoted(name)}"
        for index, name in enumerate(names_by_index.values())
    ]
    return selected_cells.selectExpr("libro", "row_idx", *columns)


def unique_column_names(headings: Column) -> Column:
    """Build a unique name per heading. From left to right, duplicates get the first unused suffix (_1, _2, ...)."""

    def normalize_heading(heading: Column) -> Column:
        name = F.when(~F.trim(heading).isin(*EMPTY_HEADINGS), snake_case(heading))
        return F.when(name != "", name).otherwise(UNNAMED_COLUMN)

    def append_unique_name(used_names: Column, base_name: Column) -> Column:
        suffixed = F.transform(
            used_names, lambda _, index: F.concat_ws("_", base_name, index + 1)
        )
        return F.concat(
            used_names,
            F.slice(
                F.array_except(F.concat(F.array(base_name), suffixed), used_names), 1, 1
            ),
        )

    return F.aggregate(
        F.transform(headings, normalize_heading),
        F.array().cast("array<string>"),
        append_unique_name,
    )
