"""Upsert and diff snapshots of a keyed table. Both sides may contain duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import skew_join
from cuadre.operators.shaping import conform_to_schema


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert `updates_df` (one row per key) into `target_df`, replacing all existing rows for each matching key."""
    return skew_join(target_df, updates_df.select(key), key, "left_anti").unionByName(
        conform_to_schema(updates_df, target_df.schema)
    )


def snapshot_diff(
    new_df: DataFrame, old_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the non-null keys that are `new`, `removed` or `changed`, with `new_rows` and `old_rows` counts.

    A key has changed if its sets of distinct rows differ in `compare_cols`, using null-safe equality.
    Grouping on the full values avoids both hash collisions and a many-to-many join on duplicate keys.
    """
    columns = [key, *(name for name in compare_cols if name != key)]
    combined_df = new_df.select(*columns, F.lit(True).alias("is_new")).unionByName(
        old_df.select(*columns, F.lit(False).alias("is_new"))
    )
    new_count = F.col("new_rows")
    old_count = F.col("old_rows")
    versions_df = (
        combined_df.filter(F.col(key).isNotNull())
        .groupBy(columns)
        .agg(
            F.count_if("is_new").alias("new_rows"),
            F.count_if(~F.col("is_new")).alias("old_rows"),
        )
    )
    key_summary_df = versions_df.groupBy(key).agg(
        F.sum(new_count).alias("new_rows"),
        F.sum(old_count).alias("old_rows"),
        F.bool_or((new_count == 0) | (old_count == 0)).alias("differs"),
    )
    change_type = (
        F.when(old_count == 0, "new")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return key_summary_df.filter("differs").select(
        key, change_type.alias("change"), new_count, old_count
    )
