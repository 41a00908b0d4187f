"""Tokenise documents and pack them into few fixed-length training sequences.

Packing is best-fit with the longest pieces first.  Pieces of one length are
interchangeable, and so are gaps of one size.  So the sweeps run on the number
of pieces and gaps of each size, at most ``capacity`` rows however large the
corpus: in each sweep the pieces of one length go to their successors, the
smallest gaps that hold them, and leave smaller gaps.  Which piece takes which
gap is settled by rank, for all rows in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import textbytes as tb
from ledgerloom.llm.numbering import number_within
from ledgerloom.llm.scratch import Scratch

CAPACITY = 2048
END_ID = 0
KNOWN_SEGMENTS = 600_000  # segments whose ids a worker remembers at a time
# How a byte-level BPE tokenizer splits a text into words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[k]`` to ``starts[k] + sizes[k]`` for each k, one after the other."""
    stops = np.cumsum(sizes)
    return np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)


class SegmentTokenizer:
    """Token ids of whole texts, encoding each distinct segment once.

    A byte-level BPE tokenizer splits a text before encoding it.  It always
    splits before a single space that stands between two other characters, so
    the segments between such spaces can be encoded apart.  Segments of common
    characters go to a faster encoder that merges by the same ranks; all
    others, which may hold special tokens or rare white space, to the
    tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._model = Tokenizer.from_file(path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that a vocabulary file writes as themselves
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t.content for t in self._model.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in self._model.get_vocab().items() if t not in special}
        self._fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._width = np.zeros(max(ranks.values()) + 1, np.int64)
        self._width[list(ranks.values())] = [len(t) for t in ranks]
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, inner: np.ndarray, keys: np.ndarray) -> None:
        """Encode segments; common ones, split on both sides, are encoded together and told apart by their bytes."""
        odd = np.append(0, np.cumsum((data >= 0xE0) | (data == ord("<"))))
        common = inner & (odd[ends] == odd[starts])
        order = np.concatenate((np.flatnonzero(common), np.flatnonzero(~common)))
        starts, ends, n = starts[order], ends[order], int(common.sum())
        together = data[_spread(starts[:n], ends[:n] - starts[:n])].tobytes().decode()
        got = np.array(self._fast.encode_ordinary(together), np.uint32)
        stops = np.searchsorted(np.cumsum(self._width[got]), np.cumsum(ends[:n] - starts[:n])) + 1
        rest = [data[a:b].tobytes().decode() for a, b in zip(starts[n:], ends[n:], strict=True)]
        alone = [np.array(x.ids, np.uint32) for x in self._model.encode_batch(rest, add_special_tokens=False)]
        stops = np.concatenate((stops, len(got) + np.cumsum([len(x) for x in alone], dtype=np.int64)))
        known = len(self._place)
        self._place.update(zip(keys[order].tolist(), range(known, known + len(order)), strict=True))
        self._ends = np.concatenate((self._ends, len(self._ids) + stops))
        self._ids = np.concatenate((self._ids, got, *alone))

    def encode(self, part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, one after the other, and each text's number of ids."""
        data, offsets = part.data, part.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        solid = (data > 32) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))  # not white space, nor the start of such
        cut = np.zeros(len(data), np.bool_)
        if len(data) > 4:
            wide = (data >= 0xE1) & (data <= 0xE3)
            cut[3:-1] = (data[3:-1] == 32) & solid[4:] & (data[2:-2] > 32) & (data[1:-3] != 0xC2) & ~wide[:-4]
        edges = offsets[:-1][np.diff(offsets) > 0]
        cut[edges] = False
        whole = ~cut
        cut[edges] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        inner = ~whole[starts] & np.append(~whole[starts[1:]], False)
        keys = tb.RollingHash(data).ranges(starts, ends)
        distinct, first, which = np.unique(np.where(inner, keys, tb.mix(keys, 9)), return_index=True, return_inverse=True)
        if len(self._place) > KNOWN_SEGMENTS:
            self._forget()
        new = np.array([name not in self._place for name in distinct.tolist()])
        if new.any():
            at = first[new]
            self._learn(data, starts[at], ends[at], inner[at], distinct[new])
        place = np.array([self._place[name] for name in distinct.tolist()])[which]
        begin, sizes = self._ends[place], self._ends[place + 1] - self._ends[place]
        ids, stops = self._ids[_spread(begin, sizes)], np.cumsum(sizes)
        return ids, np.diff(np.append(0, stops)[np.searchsorted(starts, offsets)])


def _pieces(path: str, capacity: int, digest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentTokenizer(path)
        for batch in batches:
            for part in tb.slices(batch["text"]):
                flat, sizes = encoder.encode(part)
                rows, first = [], 0
                for k, size in enumerate(sizes.tolist()):
                    ids = np.append(flat[first : first + size], np.uint32(END_ID)).astype("<u4")
                    first += size
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((part.first + k, piece, a, b - a, zlib.crc32(ids[a:b]) if digest else ids[a:b]))
                which, piece, start, length, made = zip(*rows, strict=True)
                made = pa.array(made, pa.int64() if digest else pa.list_(pa.int32()))
                columns = [batch["id"].take(pa.array(which)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), made]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "made"])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, digest: bool = False) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``capacity`` ids.

    Returns ``id_col``, ``piece`` (from 0), ``start``, ``length`` and ``ids``,
    or with ``digest`` in place of the ids ``ids_crc32``, the CRC-32 of them as
    little-endian 32-bit numbers.  Only longer documents are cut; their first
    piece takes what is over.  A null or empty text is the end id alone.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file that each
    worker can read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = "bigint" if digest else "array<int>"
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, made {made}"
    return texts.mapInArrow(_pieces(tokenizer, capacity, digest), schema).withColumnsRenamed(
        {"id": id_col, "made": "ids_crc32" if digest else "ids"}
    )


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the smallest gap that holds it.

    Returns runs ``(length, first rank, pieces, first sequence, offset)``:
    pieces of that length and rank go to consecutive sequences at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> runs of sequences (first, how many)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            size = next((g for g in range(length, capacity) if gaps[g]), capacity)
            if size == capacity:
                room = capacity // length
                first, many = opened, max(1, left // room)
                opened += many
            else:
                first, many = gaps[size].pop()
            taken = min(many, left)
            if taken < many:
                gaps[size].append((first + taken, many - taken))
            runs.append((length, rank, taken, first, capacity - size))
            if size > length:
                gaps[size - length].append((first, taken))
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, scratch: Scratch, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Every sequence is filled from offset 0 without gaps.  Ties and repeated
    rows each get a place of their own; no pieces give no rows.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row per length
    schema = "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, offset bigint"
    runs = F.broadcast(scratch.spark.createDataFrame(best_fit(counts, capacity), schema))
    ranked = number_within(pieces, "length", [id_col, "piece"], "rank").alias("p")
    inside = (F.col("p.length") == runs["length"]) & (F.col("rank") >= runs["first_rank"])
    return ranked.join(runs, inside & (F.col("rank") < runs["first_rank"] + runs["pieces"])).select(
        *(f"p.{c}" for c in pieces.columns),
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def pack_documents(docs: DataFrame, scratch: Scratch, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, digest: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack the pieces: see :func:`token_pieces` and :func:`pack`."""
    return pack(scratch.write(token_pieces(docs, tokenizer, id_col, text_col, capacity, digest), "pieces"), scratch, id_col, capacity)
