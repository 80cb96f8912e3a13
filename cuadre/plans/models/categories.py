"""Predict expense categories from amounts and times, to impute missing categories and validate newer lines.

Categories are free text, so their cardinality is unbounded. The model is therefore a lookup table rather than a tree
with a counter per class: lines are binned by amount, time of day and uninvoiced share, in grids ranging from a single
cell to very fine cells. The prediction for a line is the most frequent category of the finest cell that contains it
and has a dominant category.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import timestamp_ntz_literal
from cuadre.functions.documents import line_amount
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import label
from cuadre.operators.joins import skew_join
from cuadre.operators.ordering import ascending, descending, top_per_key
from cuadre.parameters import YEAR_START, Day, parse_day
from cuadre.plans.expenses.lines import read_reported_lines
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.workspace import resolve_job_folder, materialize


class GridResolution(NamedTuple):
    """Number of grid cells per doubling of the amount, per day, and across the 0 to 1 range of uninvoiced share."""

    amount: float
    time: int
    share: int


GRIDS = (
    GridResolution(0, 0, 0),
    GridResolution(0, 24, 0),
    GridResolution(1, 0, 1),
    GridResolution(1, 4, 1),
    GridResolution(2, 8, 2),
    GridResolution(4, 24, 2),
    GridResolution(16, 24, 4),
    GridResolution(128, 96, 8),
)
# The top category is dominant if it leads the second by this many standard deviations, or has at least this many lines.
MIN_LEAD_SCORE = 1.5
SUFFICIENT_LINE_COUNT = 20

_LINE_COLUMNS = (
    "legalizacion",
    "fecharealgasto",
    "valorconfactura",
    "valorsinfactura",
    "categoria",
)


def _finest_cell() -> Column:
    """Return a line's cell in the finest grid. Bins are right-inclusive, so lines without a time get their own bin."""
    amount = line_amount().cast("double")
    features = GridResolution(
        amount=F.signum(amount) * F.log2(1 + F.abs(amount)),
        time=(F.hour("fecharealgasto") * 60 + F.minute("fecharealgasto")) / (24 * 60),
        share=F.try_divide(F.col("valorsinfactura").cast("double"), amount),
    )
    return F.array(
        *(
            F.ceil(coalesce_zero(feature) * resolution)
            for feature, resolution in zip(features, GRIDS[-1])
        )
    )


def _explode_grid_cells() -> Column:
    """Explode to one row per `grid`, with the `cell` that contains the `finest` cell."""

    def get_enclosing_cell(grid: GridResolution) -> Column:
        return F.array(
            *(
                F.ceil(F.col("finest")[axis] * grid[axis] / GRIDS[-1][axis])
                for axis in range(len(grid))
            )
        )

    return F.posexplode(F.array(*map(get_enclosing_cell, GRIDS))).alias("grid", "cell")


def fit_category_model(lines: DataFrame) -> DataFrame:
    """Fit on all given lines, returning `grid`, `cell` and `predicted` for each cell with a dominant category."""
    counts = (
        lines.groupBy(_finest_cell().alias("finest"), "categoria")
        .count()
        .select(_explode_grid_cells(), "categoria", "count")
        .groupBy("grid", "cell", "categoria")
        .agg(F.sum("count").alias("lines"))
    )
    top_two = top_per_key(
        counts, ["grid", "cell"], [*descending("lines"), *ascending("categoria")], 2
    )
    cells = top_two.groupBy("grid", "cell").agg(
        F.min_by("categoria", "place").alias("predicted"),
        F.max("lines").alias("first"),
        F.sum("lines").alias("both"),
    )
    is_dominant = (
        2 * F.col("first") - F.col("both") >= MIN_LEAD_SCORE * F.sqrt("both")
    ) | (F.col("first") >= SUFFICIENT_LINE_COUNT)
    return cells.filter(is_dominant | (F.col("grid") == 0)).select(
        "grid", "cell", "predicted"
    )


def predict_categories(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the `predicted` category to each line. It is null only if the training set was empty."""
    binned_lines = lines.withColumn("finest", _finest_cell())
    cells = (
        binned_lines.select("finest").distinct().select("finest", _explode_grid_cells())
    )
    candidates = skew_join(cells, model, ["grid", "cell"], "inner")
    cell_predictions = candidates.groupBy("finest").agg(
        F.max_by("predicted", "grid").alias("predicted")
    )
    return skew_join(binned_lines, cell_predictions, "finest").drop("finest")


def compute_category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the line count and the share of correct predictions per actual category."""
    is_correct = F.col("predicted").eqNullSafe(F.col("categoria"))
    return (
        predictions.dropna(subset="categoria")
        .groupBy("categoria")
        .agg(
            F.count("*").alias("line_count"),
            F.avg(is_correct.cast("int")).alias("correct_share"),
        )
    )


def expense_category_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    predict_from: Day = YEAR_START
) -> DataFrame:
    """Train on the categorized lines reported before `predict_from`, and predict categories for all other lines.

    The published version contains the `model`, the predictions as `rows` and their `accuracy` per category.
    """
    is_historical = F.col("fechaaplicacion") < timestamp_ntz_literal(
        parse_day(predict_from)
    )
    lines = read_reported_lines(spark, source).withColumn(
        "categoria", label("categoria")
    )
    is_training_example = (is_historical & F.col("categoria").isNotNull()).eqNullSafe(
        True
    )
    lines = materialize(
        lines.select(*_LINE_COLUMNS, is_training_example.alias("is_example")),
        "category-lines",
    )
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "expense_category_model")
    ).replace() as version:
        model = version.write("model", fit_category_model(lines.filter("is_example")))
        inference_lines = lines.filter("NOT is_example").drop("is_example")
        predictions = version.write("rows", predict_categories(model, inference_lines))
        version.write("accuracy", compute_category_accuracy(predictions))
        return predictions
