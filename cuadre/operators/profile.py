"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.quantiles import interpolated, ranked_values

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Return one row per given column with non-null and null counts, plus exact numeric statistics or text min/max."""
    stats_exprs = [
        _column_stats_sql(name, number=f"double(`{name}`)") for name in numeric_cols
    ]
    stats_exprs += [_column_stats_sql(name, text=f"`{name}`") for name in text_cols]
    summary_df = df.agg(
        F.expr(f"array({', '.join(stats_exprs)})").alias("columns")
    ).select(F.inline("columns"))

    unpivoted_df = df.unpivot([], list(numeric_cols), "column_name", "number")
    quartiles_df = (
        ranked_values(unpivoted_df, ["column_name"], "number")
        .groupBy("column_name")
        .agg(
            *(
                interpolated(quantile).cast("double").alias(name)
                for name, quantile in QUARTILES.items()
            )
        )
    )
    return summary_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "filled",
        "missing",
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
        "text_min",
        "text_max",
    )


def _column_stats_sql(
    name: str, number: str = "double(NULL)", text: str = "string(NULL)"
) -> str:
    """Build one column's aggregate SQL. All columns are aggregated in a single pass, with no unpivot or sort."""
    return f"""struct(
        '{name}' AS column_name, count(`{name}`) AS filled, count(*) - count(`{name}`) AS missing,
        avg({number}) AS mean, stddev_samp({number}) AS std, min({number}) AS minimum, max({number}) AS maximum,
        min({text}) AS text_min, max({text}) AS text_max)"""
