"""Near-duplicate documents by fast similarity sketches, confirmed on full shingle sets.

A document's set holds its distinct shingles of ``SHINGLE`` words.  The sketch
throws every shingle into a random one of ``BANDS * ROWS`` bins, round after
round, and a bin keeps the smallest value of the first round that reached it;
from round ``BANDS * ROWS`` on, each round fills one given bin, so every
coordinate is filled, and in a few rounds for all but tiny sets.  Two sketches
agree in a coordinate with a probability equal to the sets' similarity, with
the concentration of independent samples.

Documents that agree in all rows of a band are candidates.  Equal sets are one
class from the start, so copies never meet in pairs.  Within a band, each class
first meets only the smallest one there, its pivot.  Where the classes around a
pivot are still in different components afterwards, they meet in blocks: one
row holds two blocks of documents, and only confirmed links leave it.  Every
link is confirmed on both documents' full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.scratch import Scratch, join_sized

SHINGLE = 5
BANDS, ROWS = 24, 5  # misses a pair of similarity 0.85 once in a million
BLOCK_ROWS, BLOCK_BYTES = 128, 4 << 20
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(part: tb.Slice, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text; a text of fewer words has one for all its words."""
    found = tb.words(part)
    hashes, bounds = found.hashes, found.bounds
    n = max(0, len(hashes) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = (rolled ^ hashes[k : k + n]) * np.uint64(0x9FB21C651E98DF25)
        rolled ^= rolled >> np.uint64(29)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            s = np.sort(rolled[a : b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = tb.mix(np.array([whole ^ h]), 7)[0]
            out.append(np.array([whole]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per non-empty set."""
    out = np.full(len(sets) * size, _EMPTY)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        drawn = tb.mix(values, turn + 11)
        place = (drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else turn - size
        np.minimum.at(out, row * size + np.asarray(place).astype(np.int64), np.uint64(turn << 32) | drawn & np.uint64(0xFFFFFFFF))
        open_rows = (out.reshape(-1, size) == _EMPTY).any(axis=1)
        left = open_rows[row]
        if not left.any():
            break
        values, row = values[left], row[left]
    return out.reshape(-1, size)


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    cells = sketch(sets, BANDS * ROWS).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), cells.shape[:2]).copy()
    for k in range(ROWS):
        keys = tb.mix(keys ^ cells[:, :, k], 3)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.slices(batch["text"]):
            sets = shingle_sets(part)
            sizes = np.array([len(s) for s in sets])
            some = sizes > 0
            keys = _band_keys([s for s in sets if len(s)]).view(np.int64)
            prints = [np.array([tb.mix(s, salt).sum(dtype=np.uint64) for s in sets]).view(np.int64) for salt in (5, 6)]
            ends = np.concatenate(([0], np.cumsum(some * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(part.first, len(sets)),
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(p) for p in prints),
                    pa.ListArray.from_arrays(ends, keys.ravel()),
                ],
                ["id", "n", "set_a", "set_b", "bands"],
            )


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            left, right = ([s for part in tb.slices(batch[c]) for s in shingle_sets(part)] for c in ("text_a", "text_b"))
            linked = []
            for x, y in zip(left, right, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return run


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], step: int = 1 << 14) -> np.ndarray:
    """How many elements each set on the left shares with each one on the right."""
    both = [*left, *right]
    _, column, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    dense = np.cumsum(times > 1) - 1
    keep = times[column] > 1
    owner, column = owner[keep], dense[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (first, first + step))
        cells = np.zeros((len(both), step), np.float32)
        cells[owner[a:b], column[a:b] - first] = 1
        out += cells[: len(left)] @ cells[len(left) :].T
    return out


def _confirm_blocks(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between documents of different components, for rows that hold two blocks of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                blocks = [batch[c][k].values for c in ("left", "right")]
                sets = [[s for part in tb.slices(x.field("text")) for s in shingle_sets(part)] for x in blocks]
                shared = _overlaps(*sets)
                sizes = [np.array([len(s) for s in x]) for x in sets]
                group = np.unique(pa.concat_arrays([x.field("c") for x in blocks]).to_numpy(False), return_inverse=True)[1]
                apart = group[: len(blocks[0]), None] != group[None, len(blocks[0]) :]
                a, b = np.nonzero(apart & (100 * shared >= percent * (sizes[0][:, None] + sizes[1][None] - shared)))
                yield pa.RecordBatch.from_arrays([x.field("id").take(pa.array(i)) for x, i in zip(blocks, (a, b), strict=True)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """The near-duplicate component of every row of ``docs``.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links of at least ``percent`` / 100
    similarity, itself included) and ``kept`` (the id is its component's).  A
    null text counts as empty; a text without words has an empty set and links
    with nothing.  Rows that share an id count as one document.  A row with a
    null id takes the component of its equal texts, if any has an id, and is
    not kept.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketched = scratch.write(
        texts.mapInArrow(_sketches, f"id {kind}, n bigint, set_a bigint, set_b bigint, bands array<bigint>"), "sketches"
    )
    classes = scratch.write(
        sketched.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")),
        "classes",
    )
    entries = classes.where("id is not null").select("id", "n", F.explode("bands").alias("band"))
    pivots = entries.groupBy("band").agg(F.min(F.struct("id", "n")).alias("p"), F.max("id").alias("last")).where("p.id != last")
    around = entries.join(pivots.select("band", F.col("p.id").alias("pivot"), F.col("p.n").alias("pivot_n")), "band")
    around = scratch.write(around.select("pivot", "id", "pivot_n", "n").distinct(), "around")  # a pivot is around itself
    ids = scratch.write(around.select("id").distinct(), "ids")
    wanted = scratch.write(join_sized(texts, ids, ["id"], "inner"), "texts")

    pairs = around.where("id != pivot").where(f"100 * least(n, pivot_n) >= {percent} * greatest(n, pivot_n)")
    pairs = pairs.select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    both = pairs.join(wanted.toDF("a", "text_a"), "a").join(wanted.toDF("b", "text_b"), "b")
    links = scratch.write(both.mapInArrow(_confirm(percent), pairs.schema), "links")

    grouped = scratch.write(connected_components(links, scratch, "first"), "grouped")
    placed = around.join(grouped, "id", "left").select("pivot", "id", F.coalesce("component", "id").alias("c"))
    placed = placed.join(wanted, "id")
    split = placed.groupBy("pivot").agg(
        F.min("c").alias("lo"),
        F.max("c").alias("hi"),
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("blocks"),
    )
    split = scratch.write(split.where("lo != hi"), "split")
    placed = join_sized(placed, split, ["pivot"], "inner").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    blocks = placed.repartition("pivot", "block").groupBy("pivot", "block")  # the blocks of one pivot spread over tasks
    blocks = scratch.write(blocks.agg(F.collect_list(F.struct("id", "c", "text")).alias("rows")), "blocks")
    facing = blocks.toDF("pivot", "i", "left").join(blocks.toDF("pivot", "j", "right"), "pivot").where("i <= j")
    more = scratch.write(facing.select("left", "right").mapInArrow(_confirm_blocks(percent), links.schema), "more")
    scratch.drop("around", "ids", "texts", "split", "blocks")

    components = connected_components(links.unionByName(more), scratch, "all")
    named = classes.select("set_a", "set_b", "id").join(components, "id", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    out = sketched.select("id", "n", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
