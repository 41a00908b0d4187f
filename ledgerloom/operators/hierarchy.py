"""Ancestry of nodes in a parent-pointer hierarchy, by pointer jumping.

Each node starts with the one-node segment ``[node]`` and a pointer ``top``
to its parent.  In every round, each unresolved node appends the current
segment of the node its pointer names and takes over that node's pointer, so
segment lengths double and a chain of depth ``d`` resolves in about
``log2(d)`` rounds of one self-join each, whatever the depth.  A chain is
broken when it reaches a missing id or repeats a node (a cycle).

Rounds are materialized so that the next round does not recompute the
previous ones: with a checkpoint folder configured (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``) each round is checkpointed, which also
cuts the lineage; otherwise it is persisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT, OPEN, BROKEN = "root", "open", "broken"


def _materialize(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            spark.sparkContext.setCheckpointDir(ckpt)
    if spark.sparkContext.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    out = df.persist()
    out.count()
    return out


def ancestry(nodes: DataFrame, node: str, parent: str, label: str, max_rounds: int = 64) -> DataFrame:
    """Per node: ``ids`` and ``labels`` from the node up to its root, and
    ``status`` (``root`` when the chain ends at a node without parent,
    ``broken`` on a missing id or a cycle)."""
    state = nodes.select(
        F.col(node).alias("node"),
        F.array(F.col(node)).alias("ids"),
        F.array(F.col(label)).alias("labels"),
        F.col(parent).alias("top"),
        F.when(F.col(parent).isNull(), F.lit(ROOT)).otherwise(F.lit(OPEN)).alias("status"),
    )
    state = _materialize(state)
    previous = []
    for _ in range(max_rounds):
        open_rows = state.where(F.col("status") == OPEN)
        if open_rows.isEmpty():
            break
        seg = state.select(
            F.col("node").alias("_s_node"),
            F.col("ids").alias("_s_ids"),
            F.col("labels").alias("_s_labels"),
            F.col("top").alias("_s_top"),
            F.col("status").alias("_s_status"),
        )
        j = open_rows.join(seg, F.col("top") == F.col("_s_node"), "left")
        ids = F.concat(F.col("ids"), F.col("_s_ids"))
        status = (
            F.when(F.col("_s_node").isNull(), F.lit(BROKEN))
            .when(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(BROKEN))
            .when(F.col("_s_status") == BROKEN, F.lit(BROKEN))
            .when(F.col("_s_status") == ROOT, F.lit(ROOT))
            .otherwise(F.lit(OPEN))
        )
        advanced = j.select(
            "node",
            F.when(F.col("_s_node").isNull(), F.col("ids")).otherwise(ids).alias("ids"),
            F.when(F.col("_s_node").isNull(), F.col("labels"))
            .otherwise(F.concat(F.col("labels"), F.col("_s_labels")))
            .alias("labels"),
            F.col("_s_top").alias("top"),
            status.alias("status"),
        )
        previous.append(state)
        state = _materialize(state.where(F.col("status") != OPEN).unionByName(advanced))
    else:
        raise RuntimeError(f"hierarchy not resolved after {max_rounds} rounds")
    for df in previous:
        if df.is_cached:
            df.unpersist()
    return state.drop("top")


def account_paths(accounts: DataFrame) -> DataFrame:
    """Root, depth and ``' > '``-joined name path of every account."""
    a = ancestry(accounts, "account_id", "father_account_id", "account_name")
    ok = F.col("status") == ROOT
    return a.select(
        F.col("node").alias("account_id"),
        F.when(ok, F.element_at("ids", -1)).alias("root_account_id"),
        F.when(ok, F.size("ids") - 1).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.reverse("labels"), " > ")).alias("path"),
        (~ok).alias("broken"),
        F.when(ok, F.col("ids")).alias("ancestor_ids"),
    )
