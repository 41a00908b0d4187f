"""Split a corpus into shards of nearly equal size along its metadata.

A k-d tree: every node is cut across the dimension in which its documents
spread widest, at the point that divides its bytes in proportion to the shards
on either side.  The point is found from sums per histogram bin, finer around
it in every pass, for all nodes of a level at once; only these sums reach the
driver.  Documents that agree in the dimension are ordered by their text's
checksum, so that equal texts stay together unless their group makes up more than
a tenth of a shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.numbering import number_within
from ledgerloom.llm.scratch import Scratch

_STEPS = 20  # bits for a place in a dimension; below them 32 for the checksum and 9 for the row
_BITS, _ROW_BITS, _DIGIT = 63, 9, 9  # the last pass but one tells texts apart, the last one rows
TOLERANCE = 0.001  # share of a shard by which a cut may miss
WHOLE = 0.05  # the same, where that keeps a group of equal texts together


def _find_cuts(rows: DataFrame, along: dict[int, int], goal: dict[int, float], slack: float) -> dict[int, int]:
    """For each node the key in its dimension below which its rows add up to about ``goal`` bytes."""
    low, below, cut = dict.fromkeys(along, 0), dict.fromkeys(along, 0.0), {}
    shift = _BITS
    while len(cut) < len(along):
        shift = max(0, shift - _DIGIT)
        todo = [n for n in along if n not in cut]
        wide = 1 << _DIGIT
        sums: dict[int, list[tuple[int, int]]] = {n: [] for n in todo}
        around = rows.sparkSession.createDataFrame([(n, along[n], low[n]) for n in todo], "node int, dimension int, low bigint")
        bin_ = F.shiftright(F.get("keys", F.col("dimension")) - F.col("low"), shift)
        binned = rows.join(F.broadcast(around), "node").groupBy("node", bin_.alias("bin")).agg(F.sum("size").alias("size"))
        for r in binned.where((F.col("bin") >= 0) & (F.col("bin") < wide)).collect():
            sums[r["node"]].append((r["bin"], r["size"]))
        for n in todo:
            if not sums[n]:
                cut[n] = low[n]
            for at, size in sorted(sums[n]):
                if below[n] + size >= goal[n] or at == max(sums[n])[0]:
                    low[n] += at << shift
                    # A group of equal texts is kept whole where that costs little.
                    loose = slack * (WHOLE / TOLERANCE if shift == _ROW_BITS else 1)
                    before, after = goal[n] - below[n], below[n] + size - goal[n]
                    if min(abs(before), abs(after)) <= loose or shift == 0:
                        cut[n] = low[n] + ((1 << shift) if abs(after) < abs(before) else 0)
                    break
                below[n] += size
    return cut


def shard_documents(docs: DataFrame, scratch: Scratch, dimensions: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text", shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Give every row a ``shard`` from 0 and a gapless ``slot`` from 0 within it.

    Either the number of ``shards`` is given, or ``target_bytes`` per shard.
    ``dimensions`` are numeric columns of ``docs``; nulls come first.  A row's
    ``size`` is its text's UTF-8 bytes (a null text has none) plus 8.  Returns
    ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``, one row per
    input row; repeated rows and null ids are rows like any other.
    """
    names = [f"d{k}" for k in range(len(dimensions))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        *(F.coalesce(c.cast("double"), F.lit(float("-inf"))).alias(n) for n, c in zip(names, dimensions.values(), strict=True)),
    )
    rows = scratch.write(rows, "sized")
    finite = {n: F.when(F.col(n) > float("-inf"), F.col(n)) for n in names}
    ends = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"), *(f(c).alias(f"{n}{f.__name__}") for n, c in finite.items() for f in (F.min, F.max))).first()
    if shards is None:
        shards = max(1, -(-ends["size"] // (target_bytes or ends["size"] or 1)))
    tail = F.expr(f"shiftleft(crc, {_ROW_BITS}) + pmod(xxhash64(id, size, crc), {1 << _ROW_BITS})")
    keys = {}
    for n in names:
        lo, hi = ends[f"{n}min"] or 0.0, ends[f"{n}max"] or 0.0
        place = F.greatest(F.lit(0.0), (F.col(n) - lo) / ((hi - lo) or 1.0) * ((1 << _STEPS) - 2) + 1).cast("bigint")
        keys[n] = F.shiftleft(place, _BITS - _STEPS) + tail
    tree = scratch.write(rows.select("id", "size", "crc", F.array(*keys.values()).alias("keys"), F.lit(0).alias("node")), "level-0")
    scratch.drop("sized")

    nodes, level = {0: shards}, 0
    while any(n > 1 for n in nodes.values()) and ends["size"]:
        steps = (F.shiftright(F.get("keys", F.lit(k)), _BITS - _STEPS) for k in range(len(names)))
        spread = tree.groupBy("node").agg(F.sum("size").alias("size"), F.array(*(F.max(c) - F.min(c) for c in steps)).alias("widths"))
        spread = {r["node"]: r for r in spread.collect() if nodes[r["node"]] > 1}
        along = {k: r["widths"].index(max(r["widths"])) for k, r in spread.items()}
        goal = {k: r["size"] * (nodes[k] // 2) / nodes[k] for k, r in spread.items()}
        cuts = _find_cuts(tree, along, goal, TOLERANCE * ends["size"] / shards)
        # A node is named by its first shard.
        split = scratch.spark.createDataFrame([(k, along[k], cuts[k], k + nodes[k] // 2) for k in cuts], "node int, dimension int, cut bigint, upper int")
        upper = F.when(F.get("keys", F.col("dimension")) >= F.col("cut"), F.col("upper")).otherwise(F.col("node"))
        level += 1
        tree = scratch.write(tree.join(F.broadcast(split), "node", "left").select("id", "size", "crc", "keys", upper.alias("node")), f"level-{level}")
        scratch.drop(f"level-{level - 1}")
        nodes = {first: n for k, v in nodes.items() for first, n in (((k, v // 2), (k + v // 2, v - v // 2)) if v > 1 else ((k, v),))}
    return number_within(tree.select("id", "size", "crc", F.col("node").alias("shard")), "shard", ["id", "size", "crc"], "slot").select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
