"""Remove byte strings of a given length that occur more than once in a corpus.

Positions are ranked by the bytes that follow them, at doubling lengths, and a
position leaves as soon as its string is unique.  The first ranking compares
strings of half the length at synchronised positions only: in every window of
the full length, the one whose half-length string has the smallest
fingerprint.  Equal windows pick it at the same place, so a window whose picked
string is unique is unique too, and most text is settled with one rank per
hundred bytes or so.  The second ranking is at the full length.  Neighbouring
windows that picked the same position are first ranked as one run, the pair of
all bytes before and after it; where a run as a whole is unique its windows are
ranked one by one.  Ranks are fingerprints: only their equality matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb
from ledgerloom.llm.scratch import Scratch, join_sized

LENGTH = 400
_KEY = ["text_a", "text_b"]
_SLICE_BYTES = 1 << 18  # each byte takes some hundred bytes of working arrays
_CUT_ROWS = 500  # texts cut at a time, so that they aren't all in memory twice
Batches = Iterator[pa.RecordBatch]


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _runs(length: int) -> Callable[[Batches], Batches]:
    """Runs of windows that picked the same position: from ``lo`` to ``hi``, ``at`` the picked one."""
    half = length // 2

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in tb.slices(batch["text"], _SLICE_BYTES):
                offsets = part.offsets
                if len(part.data) < length:
                    continue
                rolling = tb.RollingHash(part.data)
                prints = rolling.every(half)
                order = prints & np.uint64(0xFFFFFFFF << 32) | np.arange(len(prints), dtype=np.uint64)
                picked = (_smallest_ahead(order, length - half + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                ends = np.searchsorted(offsets, np.arange(len(picked)), "right")
                inside = np.flatnonzero(np.arange(len(picked)) + length <= offsets[ends])
                if not len(inside):
                    continue
                first = np.flatnonzero(np.diff(picked[inside], prepend=-1))
                lo, hi = inside[first], inside[np.append(first[1:], len(inside)) - 1]
                at, text = picked[lo], ends[lo] - 1
                whole = tb.mix(rolling.ranges(lo, hi + length) ^ (at - lo).astype(np.uint64), 2)
                begin = offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[k].take(pa.array(part.first + text)) for k in _KEY),
                        pa.array(prints[at].view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        *(pa.array(x - begin) for x in (lo, hi, at)),
                    ],
                    [*_KEY, "half", "whole", "lo", "hi", "at"],
                )

    return run


def _windows(length: int) -> Callable[[Batches], Batches]:
    """The fingerprint of every window of the given runs, within the group of its half-length string."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in tb.slices(batch["text"], _SLICE_BYTES):
                rows = [batch["runs"][part.first + k].values for k in range(len(part.offsets) - 1)]
                text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
                flat = pa.concat_arrays(rows)
                lo, hi, at, half = (flat.field(c).to_numpy(False) for c in ("lo", "hi", "at", "half"))
                times = hi - lo + 1
                which = np.repeat(np.arange(len(lo)), times)
                start = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + lo[which]
                where = start + part.offsets[text[which]]
                prints = tb.RollingHash(part.data).ranges(where, where + length)
                prints = tb.mix(prints ^ half[which].view(np.uint64) ^ tb.mix((at[which] - start).astype(np.uint64), 4), 3)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[k].take(pa.array(part.first + text[which])) for k in _KEY), pa.array(start), pa.array(prints.view(np.int64))],
                    [*_KEY, "lo", "window"],
                )

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _cut(batches: Batches) -> Batches:
    """Merge each text's spans and take them out."""
    for batch in (whole.slice(k, _CUT_ROWS) for whole in batches for k in range(0, whole.num_rows, _CUT_ROWS)):
        kept, removed = [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = text.as_buffer().to_pybytes()
            if not spans.is_valid:
                kept.append(data)
                removed.append([])
                continue
            lo, hi = (spans.values.field(c).to_numpy(False) for c in ("lo", "hi"))
            order = np.argsort(lo, kind="stable")
            lo, hi = lo[order], np.maximum.accumulate(hi[order])
            fresh = np.append(True, lo[1:] > hi[:-1])
            a, b = lo[fresh].tolist(), hi[np.append(fresh[1:], True)].tolist()
            kept.append(b"".join(data[x:y] for x, y in zip([0, *b], [*a, len(data)], strict=True)))
            removed.append([{"start": x, "length": y - x} for x, y in zip(a, b, strict=True)])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(kept, pa.binary()), pa.array(removed, _SPANS)], ["id", "kept", "removed"])


def remove_repeated_spans(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts anywhere else.

    Another start in the same text counts, overlapping ones too; strings never
    cross texts.  All are judged on the input, so every copy goes.  Returns one
    row per input row: ``id_col``, ``kept`` (the UTF-8 bytes left, which may
    begin or end inside a character) and ``removed`` (the maximal removed runs,
    as byte ``start`` and ``length``).  A null text counts as empty.  Ids may
    be null or repeated: texts, not ids, carry the spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    keyed = keyed.withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")})
    key, place = "text_a bigint, text_b bigint", "lo bigint, hi bigint, at bigint"
    long_enough = keyed.where(F.octet_length("text") >= length).drop("id")
    runs = scratch.write(long_enough.mapInArrow(_runs(length), f"{key}, half bigint, whole bigint, {place}"), "runs")

    halves = scratch.write(runs.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "halves")
    runs = scratch.write(join_sized(runs, halves, ["half"], "inner"), "repeated")  # stored first, so that Spark can split a common half
    scratch.drop("runs", "halves")
    example = F.min(F.struct(*_KEY, "lo", "hi", "at", "half")).alias("run")
    wholes = scratch.write(runs.groupBy("half", "whole").agg(F.count("*").alias("n"), example), "wholes")
    spans = runs.join(wholes.where("n > 1").select("half", "whole"), ["half", "whole"]).select(*_KEY, "lo", "hi").distinct()

    unsettled = wholes.groupBy("half").agg(F.min("n").alias("least"), F.count("*").alias("kinds")).where("least = 1 and kinds > 1")
    by_text = wholes.join(unsettled.select("half"), "half").groupBy("run.text_a", "run.text_b").agg(F.collect_list("run").alias("runs"))
    by_text = scratch.write(by_text, "by_text")
    texts = join_sized(long_enough, by_text, _KEY, "inner", 32 + 56 * F.size("runs"))
    windows = scratch.write(texts.mapInArrow(_windows(length), f"{key}, lo bigint, window bigint"), "windows")
    again = scratch.write(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "again")
    found = scratch.write(join_sized(windows, again, ["window"], "inner").select(*_KEY, "lo", F.col("lo").alias("hi")), "found")
    scratch.drop("by_text", "windows", "again")

    span = F.struct("lo", (F.col("hi") + length).alias("hi"))
    by_text = scratch.write(spans.unionByName(found).groupBy(*_KEY).agg(F.collect_list(span).alias("spans")), "spans")
    scratch.drop("repeated", "wholes", "found")
    kind = keyed.schema["id"].dataType.simpleString()
    cut = join_sized(keyed, by_text, _KEY, "left", 32 + 24 * F.size("spans")).select("id", "text", "spans")
    return cut.mapInArrow(_cut, f"id {kind}, kept binary, removed array<struct<start: bigint, length: bigint>>").withColumnRenamed("id", id_col)
