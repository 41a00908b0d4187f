"""The trie of all conversations: one node for every distinct sequence of first turns.

Conversations are sorted by their turns and cut into shards of equal size.  A node
whose conversations lie in one shard is finished there, in one pass over the sorted
rows that holds little more than the turns it is inside of.  Only a node that is the
beginning of a conversation at which two shards part can reach into both.  These
nodes, the skeleton, are known before the pass and given to every shard.  Each shard
passes on what it has below them, Spark adds that up for each, and the sums are
carried from the deepest ones to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import Scratch, join_sized

SHARD_BYTES, MOST_SHARDS = 1 << 20, 4096
SAMPLES = 16  # conversations per shard, to find where shards part
ENDS = 4096  # ids in one row
_TURN = 16  # bytes that stand for a turn
Batches = Iterator[pa.RecordBatch]


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


class _Node:
    """A sequence of turns, with what is known so far of the conversations that begin with it."""

    __slots__ = ("children", "depth", "ends", "finished", "first", "leaves", "n", "place", "saved", "words")

    def __init__(self, depth: int, words: int, place: int | None):
        self.depth, self.words, self.place = depth, words, place  # place: in the skeleton, if it is part of it
        self.first, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.finished: list[tuple] = []  # its children's rows, which lack its first conversation
        self.ends: list = []

    def add(self, first: object, n: int, leaves: int, saved: int) -> None:
        """Take in a finished child."""
        self.first = first if self.first is None else min(self.first, first)
        self.n, self.children, self.leaves, self.saved = self.n + n, self.children + 1, self.leaves + leaves, self.saved + saved

    def totals(self) -> tuple:
        """The node's first conversation, conversations, leaves and saved tokens, once it is complete."""
        return self.first, self.n, self.leaves or 1, self.saved + (self.n - 1) * self.words


_COLUMNS = ["kind", "place", "first", "depth", "parent", "n", "children", "leaves", "saved", "words", "ends"]


def _shard_of(borders: list[tuple[bytes, object]]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            shard = [bisect_right(borders, key) for key in zip(batch["path"].to_pylist(), batch["conv"].to_pylist(), strict=True)]
            yield batch.append_column("shard", pa.array(shard, pa.int32()))

    return run


def _walk(skeleton: dict[bytes, int], schema: pa.Schema) -> Callable[[Batches], Batches]:
    """Finish the nodes of sorted shards; for the skeleton, what each shard has below it."""

    def ends(node: _Node, first: object) -> Iterator[tuple]:
        return (("ends", node.place, first, node.depth, *[None] * 6, node.ends[k : k + ENDS]) for k in range(0, len(node.ends), ENDS))

    def close(node: _Node, above: _Node | None, out: list[tuple]) -> None:
        if node.place is not None:
            out.append(("part", node.place, node.first, node.depth, None, node.n, node.children, node.leaves, node.saved, node.words, None))
            out.extend(ends(node, None))
            return
        first, n, leaves, saved = node.totals()
        out.extend((*row[:4], first, *row[5:]) for row in node.finished)
        out.extend(ends(node, first))
        row = ("node", above.place, first, node.depth, None, n, node.children, leaves, saved, None, None)
        (out if above.place is not None else above.finished).append(row)
        above.add(first, n, leaves, saved)

    def run(batches: Batches) -> Batches:
        open_: list[_Node] = []
        out: list[tuple] = []
        shard, before = None, b""

        def close_to(depth: int) -> None:
            while len(open_) > depth:
                node = open_.pop()
                close(node, open_[-1] if open_ else None, out)

        def flush() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
            out.clear()
            return made

        for batch in batches:
            for at, path, words, conv in zip(*(batch[c].to_pylist() for c in ("shard", "path", "words", "conv")), strict=True):
                if at != shard:
                    close_to(0)
                    shard, before = at, b""
                    open_.append(_Node(0, 0, skeleton[b""]))
                same = 0
                while same < len(before) and before[same : same + _TURN] == path[same : same + _TURN]:
                    same += _TURN
                close_to(same // _TURN + 1)
                for depth in range(len(open_), len(words) + 1):
                    inside = open_[-1].place is not None  # below other nodes no skeleton begins
                    open_.append(_Node(depth, words[depth - 1], skeleton.get(path[: depth * _TURN]) if inside else None))
                node, before = open_[-1], path
                node.n += 1
                node.first = conv if node.first is None else min(node.first, conv)
                node.ends.append(conv)
                if node.place is not None and len(node.ends) == ENDS:
                    out.extend(ends(node, None))
                    node.ends = []
                if len(out) > 10_000:
                    yield flush()
        close_to(0)
        if out:
            yield flush()

    return run


def _join_skeleton(paths: list[bytes], parts: list[Row]) -> list[tuple]:
    """The skeleton's nodes, each with what all shards have below it and with the skeleton's own nodes below."""
    at, nodes = {path: k for k, path in enumerate(paths)}, {}
    for r in parts:
        node = nodes[r["place"]] = _Node(r["depth"], r["words"], r["place"])
        node.first, node.n, node.children, node.leaves, node.saved = (r[c] for c in ("first", "n", "children", "leaves", "saved"))
    above = {k: at[paths[k][:-_TURN]] for k in nodes if paths[k]}
    for k in sorted(above, key=lambda k: -nodes[k].depth):
        nodes[above[k]].add(*nodes[k].totals())
    rows = []
    for k, node in nodes.items():
        first, n, leaves, saved = node.totals()
        rows.append((k, first, node.depth, nodes[above[k]].first if k in above else None, n, node.children, leaves, saved))
    return rows


def prefix_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of the conversations in ``turns``, one row a turn, and where each of them ends.

    ``nodes`` has one row per distinct sequence of first turns, the empty one
    included: ``conv_id`` (the smallest conversation that begins so; with ``depth``,
    the number of turns, it names the node), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree) and
    ``saved_tokens`` (words that needn't be read again when shared turns are read
    once, over the subtree).  ``ends`` has the node's ``conv_id`` and ``depth`` and
    ``ids``, the conversations that end there, ascending; long lists go on in
    further rows.

    Turns go by ``turn_col``, nulls first, equal ones in a repeatable order.  A null
    role or text is empty.  Turns without a conversation don't count.
    ``conversations`` names further ones that may have no turns.  A conversation's
    turns must fit one row at ``20`` bytes each.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("int")
    rows = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), words.alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).alias("conv")).dropna().distinct(), allowMissingColumns=True)
    rows = rows.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    rows = scratch.write(rows.select("conv", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words")), "paths")
    size = rows.agg(F.count("*").alias("n"), F.sum(F.octet_length("path") * 1.25 + 16).alias("bytes")).first()
    shards = min(MOST_SHARDS, int((size["bytes"] or 0) // SHARD_BYTES) + 1)

    draw = F.expr("pmod(xxhash64(conv, 29), 1000000)") < 1e6 * min(1.0, SAMPLES * shards / max(1, size["n"]))
    sample = sorted((bytes(r["path"]), r["conv"]) for r in rows.where(draw).select("path", "conv").collect()) if shards > 1 else []
    borders = sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []
    paths = sorted({b"", *(path[:k] for path, _ in borders for k in range(_TURN, len(path) + 1, _TURN))})
    kind, conv = rows.schema["conv"].dataType.simpleString(), rows.select("conv").limit(0).toArrow().schema.field("conv").type
    dealt = rows.mapInArrow(_shard_of(borders), f"conv {kind}, path binary, words array<int>, shard int")
    dealt = dealt.repartitionByRange(len(borders) + 1, "shard").sortWithinPartitions("shard", "path", "conv")
    types = [pa.string(), pa.int32(), conv, pa.int32(), conv, *[pa.int64()] * 4, pa.int32(), pa.list_(conv)]
    numbers = "n bigint, children bigint, leaves bigint, saved bigint"
    walk = _walk({path: k for k, path in enumerate(paths)}, pa.schema(list(zip(_COLUMNS, types, strict=True))))
    found = dealt.mapInArrow(walk, f"kind string, place int, first {kind}, depth int, parent {kind}, {numbers}, words int, ends array<{kind}>")
    found = scratch.write(found, "found")

    sums = [f(c).alias(c) for f, c in ((F.min, "first"), (F.first, "depth"), (F.first, "words"), *((F.sum, c) for c in ("n", "children", "leaves", "saved")))]
    parts = found.where("kind = 'part'").groupBy("place").agg(*sums).collect()  # a row per turn at which shards part
    joined = scratch.spark.createDataFrame(_join_skeleton(paths, parts), f"place int, first {kind}, depth int, parent {kind}, {numbers}")
    skeleton = scratch.write(joined, "skeleton")
    names = skeleton.select("place", F.col("first").alias("named"))
    columns = [F.col("first").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")]
    nodes = join_sized(found.where("kind = 'node'"), names, ["place"], "left").withColumn("parent", F.coalesce("parent", "named"))
    ends = join_sized(found.where("kind = 'ends'"), names, ["place"], "left")
    return Trie(
        nodes.select(*columns).unionByName(skeleton.select(*columns)),
        ends.select(F.coalesce("first", "named").alias("conv_id"), "depth", F.col("ends").alias("ids")),
    )


def _digest(batches: Batches) -> Batches:
    at, made = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ids in zip(zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist(), strict=True), batch["ids"].to_pylist(), strict=True):
            if node != at:
                if at:
                    done.append((*at, made.hexdigest()))
                at, made = node, hashlib.sha256()
            else:
                made.update(b",")
            made.update(",".join(map(str, ids)).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), (batch["conv_id"].type, pa.int32(), pa.string()), strict=True)], _DIGEST)
        kind = batch["conv_id"].type
    if at:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*at, made.hexdigest()), (kind, pa.int32(), pa.string()), strict=True)], _DIGEST)


_DIGEST = ["conv_id", "depth", "ends_sha256"]


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes, each with the SHA-256 of the comma-joined ids that end there, to compare two tries by."""
    order = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ids")[0])
    digests = order.mapInArrow(_digest, f"conv_id {trie.ends.schema['conv_id'].dataType.simpleString()}, depth int, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
