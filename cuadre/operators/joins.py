"""Skew-tolerant joins for data in which a single hot key accounts for most of the rows."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS_PER_PARTITION = 8
# Bloom filter size in 64-bit words; must be a power of two. Caps the broadcast size regardless of key count.
BLOOM_FILTER_WORDS = 1 << 19


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `left_df` to `right_df` on identically named columns so that a hot key in `left_df` can be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An input just grouped by the
    join key, or a second join on the same key, silently disables the optimization. Adding a hash of
    the key to the condition forces dedicated shuffles for this join. Spark can still broadcast a
    small table.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    for key in join_keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (left_df, right_df)
        )
        if left_type != right_type:
            raise TypeError(f"key {key} is {left_type} here and {right_type} there")
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    seed = F.lit(zlib.crc32(" ".join(left_df.columns + right_df.columns).encode()))
    condition = F.xxhash64(seed, *join_keys) == F.xxhash64(seed, *key_aliases.values())
    for key, right_key in key_aliases.items():
        condition &= (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, salt_source_col: str
) -> DataFrame:
    """Inner join with salting to distribute each key of `left_df` across all tasks, even without AQE.

    The salt is a hash of `salt_source_col`. Rows of `right_df` are replicated only for the salts that occur for
    their key, so `left_df` is scanned twice.
    """
    num_salts = SALTS_PER_PARTITION * int(
        left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = left_df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_source_col), F.lit(num_salts))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(right_df, key)
    return skew_join(salted_df, replicated_df, [key, "_salt"], "inner").drop("_salt")


def skew_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join two DataFrames, tolerating a hot key on the right side.

    Spark cannot split the nullable side of an outer join. Padding `right_df` with one row of nulls per
    unmatched key allows an inner join, which can be split on both sides. If `left_df` is expensive to
    compute, pass a cheaper DataFrame containing at least its non-null keys as `keys_from`.
    Padding is skipped if the size estimate of `right_df` lets Spark broadcast it.
    """
    if _is_broadcastable(right_df):
        return skew_join(left_df, right_df, key)
    non_null_df = right_df.filter(F.col(key).isNotNull())
    left_keys_df = (
        (left_df if keys_from is None else keys_from)
        .select(key)
        .union(left_df.sparkSession.sql("SELECT NULL"))
    )
    padding_df = (
        left_keys_df.withColumn("_present", F.lit(False))
        .union(non_null_df.select(key, F.lit(True)))
        .groupBy(key)
        .agg(F.max("_present").alias("_present"))
        .filter("NOT _present")
        .select(key)
    )
    return skew_join(
        left_df,
        non_null_df.unionByName(padding_df, allowMissingColumns=True),
        key,
        "inner",
        null_safe=True,
    )


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def split_by_bloom_filter(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches against `known_df`.

    Each known key sets one bit in a broadcast Bloom filter. The false positive rate grows with the number of known
    keys, so the possible matches still require an exact check. Null is treated as a regular key.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(known_df.schema[key].dataType) for key in keys)
    )
    word_index = F.shiftright(key_hash, 6).bitwiseAND(BLOOM_FILTER_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = known_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).drop(*bloom_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def filter_known_keys(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `known_df`, which may contain duplicate keys."""
    return skew_join(df, known_df.select(key).distinct(), key, "left_semi")


def with_new_key(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in `known_df`, excluding null keys."""
    return skew_join(
        df.filter(F.col(key).isNotNull()),
        known_df.select(key).distinct(),
        key,
        "left_anti",
    )


def flag_selected_keys(
    df: DataFrame, selected_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, set to 1 where the key exists in `selected_df` and null otherwise."""
    return skew_join(
        df, selected_df.select(key).distinct().withColumn(flag_col, F.lit(1)), key
    )


def hint_merge_unless_small(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless `df` is small enough to broadcast with all its columns.

    Spark estimates size from the fraction of the files attributed to the projected columns. Millions of keys can be
    estimated at a few megabytes, yet take hundreds as a hash table that cannot spill.
    """
    return df if _is_broadcastable(df) else df.hint("merge")
