"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators take one row per `node` with its `parent` (null or another node in the input) and an
`amount`. They use pointer jumping, so the number of iterations is logarithmic in the longest chain.
Each iteration keeps one row per node; ancestor-descendant pairs are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.money import cast_money, coalesce_zero
from cuadre.operators.joins import skew_join
from cuadre.sources.workspace import discard, materialize_and_measure


def trace_to_root(nodes: DataFrame) -> DataFrame:
    """Return each node's `root`, its `depth` in edges and the sum of amounts along the path (`path_total`).

    If the path reaches a cycle, those three columns are null and `circular` is true.
    """
    # Each row represents the path from `node` up to `root`; `ahead` is the next ancestor to visit.
    is_unresolved = F.col("ahead").isNotNull()
    paths = nodes.select(
        "node",
        "parent",
        F.col("parent").alias("ahead"),
        F.col("node").alias("root"),
        F.lit(0).cast("bigint").alias("depth"),
        cast_money("amount").alias("path_total"),
    )
    paths, metrics = materialize_and_measure(paths, "chains", open=F.count("ahead"))
    prev_unresolved_count = None
    # Depths are contiguous, so once an iteration resolves no paths, all remaining paths lead to cycles.
    while metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = metrics["open"]
        extended, metrics = materialize_and_measure(
            _extend_unresolved_paths(paths), "chains", open=F.count("ahead")
        )
        paths = paths.filter(~is_unresolved).unionByName(extended)
    return paths.select(
        "node",
        "parent",
        *(
            F.when(~is_unresolved, F.col(name)).alias(name)
            for name in ("root", "depth", "path_total")
        ),
        is_unresolved.alias("circular"),
    )


def _extend_unresolved_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its `ahead` node."""
    next_paths = paths.select(
        F.col("node").alias("ahead"),
        F.struct("ahead", "root", "depth", "path_total").alias("following"),
    )
    return skew_join(paths, next_paths, "ahead", "inner").select(
        "node",
        "parent",
        "following.ahead",
        "following.root",
        (F.col("depth") + 1 + F.col("following.depth")).alias("depth"),
        cast_money(F.col("path_total") + F.col("following.path_total")).alias(
            "path_total"
        ),
    )


def descendant_totals(nodes: DataFrame) -> DataFrame:
    """Return each node's `amount`, descendant count (`descendants`) and sum of their amounts (`descendant_total`).

    Each descendant is counted once. For a node on a cycle, every other node that reaches the cycle is a descendant.
    """
    # After k iterations, `size` and `total` cover the nodes fewer than 2**k levels below, `ahead` is the
    # ancestor 2**k levels above, and `least` is the minimum node on the path to it.
    state = nodes.select(
        "node",
        cast_money("amount").alias("amount"),
        F.col("parent").alias("ahead"),
        F.col("node").alias("least"),
        F.lit(1).cast("bigint").alias("size"),
        cast_money("amount").alias("total"),
        F.lit(True).alias("reached"),
        F.lit(True).alias("least_changed"),
        F.col("node").alias("circle"),
    )
    is_reached = F.col("reached")
    prev_reached_count = None
    stale_states = []
    while True:
        state, metrics = materialize_and_measure(
            state,
            "subtrees",
            reached=F.count_if(is_reached),
            unsettled=F.count_if(is_reached & F.col("least_changed")),
        )
        discard(*stale_states)
        # Once the reached count stops decreasing, the nodes still reached are exactly those on cycles.
        if metrics["reached"] == 0 or (
            metrics["reached"] == prev_reached_count and metrics["unsettled"] == 0
        ):
            break
        prev_reached_count = metrics["reached"]
        stale_states = [state]
        state = _double_subtrees(state)

    nodes_with_cycle_id = state.withColumn(
        "circle", F.when(is_reached, F.col("circle"))
    )
    cycle_totals = (
        state.filter(F.col("circle").isNotNull())
        .groupBy("circle")
        .agg(F.count("*").alias("circle_size"), F.sum("amount").alias("circle_total"))
    )
    return skew_join(nodes_with_cycle_id, cycle_totals, "circle").select(
        "node",
        "amount",
        (F.coalesce("circle_size", "size") - 1).alias("descendants"),
        cast_money(F.coalesce("circle_total", "total") - F.col("amount")).alias(
            "descendant_total"
        ),
    )


def _double_subtrees(state: DataFrame) -> DataFrame:
    ancestors = state.select(
        F.col("node").alias("ahead"), F.struct("ahead", "least").alias("above")
    )
    subtree_totals = (
        state.filter(F.col("ahead").isNotNull())
        .groupBy(F.col("ahead").alias("node"))
        .agg(F.sum("size").alias("size_below"), F.sum("total").alias("total_below"))
    )
    return skew_join(
        state.join(subtree_totals, "node", "left"), ancestors, "ahead"
    ).select(
        "node",
        "amount",
        "above.ahead",
        F.least("least", "above.least").alias("least"),
        (F.col("size") + coalesce_zero("size_below")).alias("size"),
        cast_money(F.col("total") + coalesce_zero("total_below")).alias("total"),
        F.col("size_below").isNotNull().alias("reached"),
        (F.col("above.least") < F.col("least")).alias("least_changed"),
        F.col("above.least").alias("circle"),
    )
