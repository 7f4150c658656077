"""Walking reporting lines (employee -> manager edges) on Spark.

Each employee has at most one manager edge, so the upward path from any
employee is unique.  The walk advances every open path by one edge per
iteration with a join against the edge table; a path stops at the top, or
just before it would revisit an id already on it (a loop).  Iterations are
bounded by the depth of the organisation.  The frontier is checkpointed
(reliably, to the shared checkpoint folder) after every step and finished
paths every few steps, so plans stay small and a lost executor never
replays the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, step: int) -> DataFrame:
    return df.checkpoint(eager=True) if step % CHECKPOINT_EVERY == 0 else df


def walk_up(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Follow manager edges upward from every start node.

    ``edges(node, parent)`` has one row per node with a non-NULL parent that
    may be followed; ``starts(node)`` lists the walkers.  Returns one row per
    start with ``path`` (array of ids from the start upward), ``depth``
    (edges taken) and ``in_loop`` (the next step would revisit the path).
    """
    e = edges.select(F.col("node").alias("_at"), F.col("parent").alias("_next"))
    state = starts.select(F.col("node").alias("start"), F.array(F.col("node")).alias("path"),
                          F.col("node").alias("_at"), F.lit(False).alias("in_loop"), F.lit(True).alias("_open"))
    done = None
    step = 0
    while True:
        step += 1
        open_ = state.where("_open").drop("_open")
        closed = state.where(~F.col("_open")).drop("_open")
        done = closed if done is None else done.unionByName(closed)
        moved = open_.join(e, "_at", "left")
        nxt = F.col("_next")
        revisit = F.array_contains(F.col("path"), nxt)
        state = moved.select(
            "start",
            F.when(nxt.isNotNull() & ~revisit, F.concat("path", F.array(nxt))).otherwise(F.col("path")).alias("path"),
            F.when(nxt.isNotNull() & ~revisit, nxt).otherwise(F.col("_at")).alias("_at"),
            F.coalesce(nxt.isNotNull() & revisit, F.lit(False)).alias("in_loop"),
            F.coalesce(nxt.isNotNull() & ~revisit, F.lit(False)).alias("_open"))
        state = state.checkpoint(eager=True)
        done = _cut(done, step)
        if state.where("_open").limit(1).count() == 0:
            break
    result = state.drop("_open") if done is None else done.unionByName(state.drop("_open"))
    return result.select("start", "path", (F.size("path") - 1).alias("depth"), "in_loop")
