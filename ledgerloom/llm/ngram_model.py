"""An interpolated modified Kneser-Ney bigram model of a corpus, and texts scored by it.

Counting runs in Spark.  Each task counts the word pairs of its texts and deals
them to parts by the first word's fingerprint; pairs whose first word is so
common that it would fill a part go by both words.  A part's task adds the
counts up and stores them as an array sorted by pair fingerprint in the shared
folder; a second round does the same for what is known of single words.  Score
tasks map these files into memory, a few at a time, so that all workers of a machine
share one copy and read only what they look up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb
from ledgerloom.llm.scratch import Scratch

PART_BYTES = 16 << 20  # text per part of the model
OPEN_FILES = 32  # that a score task has mapped at a time
FLUSH_WORDS = 3_000_000  # words that a task counts before it passes the counts on
START, END = np.uint64(tb.word_hash("\x01 start")), np.uint64(tb.word_hash("\x01 end"))  # no word holds a space
Batches = Iterator[pa.RecordBatch]
_PAIR = np.dtype([("key", "<u8"), ("n", "<u4")])
_WORD = np.dtype([("key", "<u8"), ("n", "<i8"), ("before", "<f4"), ("once", "<f4"), ("twice", "<f4"), ("more", "<f4")])


def _tokens(part: tb.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of each text after the one before it; an end follows each text's last word."""
    found = tb.words(part)
    bounds = found.bounds + np.arange(len(found.bounds))
    second = np.full(bounds[-1], END)
    inner = np.ones(len(second), np.bool_)
    inner[bounds[1:] - 1] = False
    second[inner] = found.hashes
    first = np.roll(second, 1)
    first[bounds[:-1]] = START
    return first, second, bounds


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return tb.mix(first * np.uint64(0x9FB21C651E98DF25) + second, 8)


def _part(place: np.ndarray, parts: int) -> np.ndarray:
    """Parts divide the range of ``place`` evenly, so that sorted places are in the order of parts."""
    return ((place >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _place(first: np.ndarray, second: np.ndarray, common: np.ndarray) -> np.ndarray:
    return np.where(np.isin(first, common), tb.mix(first ^ second, 12), first)


def _dealt(place: np.ndarray, columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row per part with the columns' values for it, as bytes."""
    order = np.argsort(place)
    cuts = np.searchsorted(_part(place[order], parts), np.arange(parts + 1))
    columns = [c[order] for c in columns]
    full = np.flatnonzero(np.diff(cuts))
    cells = [pa.array([c[cuts[k] : cuts[k + 1]].tobytes() for k in full], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(full), *cells], ["part", *(f"c{k}" for k in range(len(cells)))])


def _gathered(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _common_words(parts: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in tb.slices(batch["text"], 4 * tb.SLICE_BYTES):
                word, n = np.unique(_tokens(part)[0], return_counts=True)
                often = n * 4 * parts >= n.sum()
                yield pa.RecordBatch.from_arrays([pa.array(word[often].view(np.int64)), pa.array(n[often])], ["word", "n"])

    return run


def _count_pairs(parts: int, common: np.ndarray) -> Callable[[Batches], Batches]:
    def flush(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        first, second = (np.concatenate(x) for x in zip(*held, strict=True))
        _, at, n = np.unique(_pair_key(first, second), return_index=True, return_counts=True)
        first, second = first[at], second[at]
        return _dealt(_place(first, second, common), [first, second, n.astype("<u4")], parts)

    def run(batches: Batches) -> Batches:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in tb.slices(batch["text"]):
                held.append(_tokens(part)[:2])
                if sum(len(x) for x, _ in held) > FLUSH_WORDS:
                    yield flush(held)
                    held = []
        if held:
            yield flush(held)

    return run


def _save(folder: str, name: str, rows: np.ndarray) -> None:
    """Write a file as a whole, whichever attempt of a task ends first."""
    os.makedirs(folder, exist_ok=True)
    rows.tofile(draft := f"{folder}/.{name}-{uuid4().hex}")
    os.replace(draft, f"{folder}/{name}")


def _sum_by(key: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct keys in order, the columns' sums for each, and where each stands first."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    return key[order[first]], [np.add.reduceat(c[order], first) for c in columns], order[first]


def _store_pairs(folder: str, parts: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        first, second, n = (_gathered(table, c, kind) for c, kind in (("c0", "<u8"), ("c1", "<u8"), ("c2", "<u4")))
        key, (n,), at = _sum_by(_pair_key(first, second), [n.astype(np.int64)])
        first, second = first[at], second[at]
        rows = np.zeros(len(key), _PAIR)
        rows["key"], rows["n"] = key, np.minimum(n, 2**32 - 1)
        _save(folder, f"pairs-{table['part'][0].as_py()}", rows)
        ones, none = np.ones(len(n)), np.zeros(len(n))
        starts = first == START  # counted as a word that is never predicted
        word, sums, _ = _sum_by(
            np.concatenate((second, first)),
            [np.concatenate(x) for x in ((n.astype(float), np.where(starts, n, 0)), (ones, none), *((none, c) for c in (n == 1, n == 2, n > 2)))],
        )
        dealt = _dealt(word, [word, *sums], parts)
        tally = np.bincount(np.minimum(n, 5), minlength=6)[1:5].astype(float).tobytes()
        return pa.Table.from_batches([dealt.append_column("tally", pa.array([tally] + [b""] * (len(dealt) - 1), pa.binary()))])

    return run


def _store_words(folder: str) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        word, sums, _ = _sum_by(_gathered(table, "c0", "<u8"), [_gathered(table, f"c{k}", "<f8") for k in range(1, 6)])
        rows = np.zeros(len(word), _WORD)
        rows["key"] = word
        for name, column in zip(("n", "before", "once", "twice", "more"), sums, strict=True):
            rows[name] = column
        _save(folder, f"words-{table['part'][0].as_py()}", rows)
        real = word != START
        before = np.bincount(np.minimum(sums[1][real], 5).astype(np.int64), minlength=6)[1:]
        tally = _gathered(table, "tally", "<f8").reshape(-1, 4).sum(axis=0)
        row = [sums[0][real].sum(), real.sum(), sums[1].sum(), *before, *tally]
        return pa.table([pa.array([float(x)]) for x in row], names=_TOTALS)

    return run


_TOTALS = ["tokens", "words", "pairs", *(f"before{k}" for k in range(1, 6)), *(f"pairs{k}" for k in range(1, 5))]


def discounts(one: float, two: float, three: float, four: float) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many entries have a count of 1 to 4."""
    y = one / (one + 2 * two) if one else 0.5
    parts = [(k - (k + 1) * y * b / a) if a and b else 0.5 * k for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(parts, 1))])


@dataclass
class NgramModel:
    folder: str
    parts: int
    common: np.ndarray
    tokens: int  # training tokens, ends included
    words: int  # distinct ones
    pairs: float
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float  # probability that the word distribution leaves to all words alike


def train_ngrams(docs: DataFrame, scratch: Scratch, text_col: str = "text") -> NgramModel:
    """Count all whole texts of ``docs``; a null text is empty and has the end token alone.

    The model's files stay in the shared folder, which must be a path that
    every worker can open.  No rows give a model that finds all words alike.
    """
    where = urlparse(scratch.folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files into memory, so spark.checkpoint.dir must be a mounted folder: {scratch.folder}")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, parts = f"{where.path}/ngrams", int(size // PART_BYTES) + 1
    often = texts.mapInArrow(_common_words(parts), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    often = often.orderBy(F.desc("n"), "word").limit(4 * parts).toPandas()  # only steers where pairs are counted
    common = often["word"].to_numpy(np.int64).view(np.uint64)
    pairs = texts.mapInArrow(_count_pairs(parts, common), "part bigint, c0 binary, c1 binary, c2 binary")
    cells = ", ".join(f"c{k} binary" for k in range(6))
    single = pairs.groupBy("part").applyInArrow(_store_pairs(folder, parts), f"part bigint, {cells}, tally binary")
    totals = single.groupBy("part").applyInArrow(_store_words(folder), ", ".join(f"{c} double" for c in _TOTALS))
    t = totals.agg(*(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in _TOTALS)).first()
    taken = discounts(*(t[f"before{k}"] for k in range(1, 5)))
    few = t["before1"], t["before2"], t["before3"] + t["before4"] + t["before5"]
    spare = sum(d * n for d, n in zip(taken[1:], few, strict=True)) / t["pairs"] if t["pairs"] else 1.0
    return NgramModel(folder, parts, common, int(t["tokens"]), int(t["words"]), t["pairs"], discounts(*(t[f"pairs{k}"] for k in range(1, 5))), taken, spare)


@lru_cache(OPEN_FILES)
def _stored(path: str, dtype: np.dtype) -> np.ndarray:
    return np.memmap(path, dtype, "r") if os.path.exists(path) else np.zeros(0, dtype)


def _score(model: NgramModel) -> Callable[[Batches], Batches]:
    def look_up(kind: str, dtype: np.dtype, place: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The stored rows of keys, zeros for unknown ones."""
        out = np.zeros(len(keys), dtype)
        order = np.lexsort((keys, part := _part(place, model.parts)))
        cuts = np.searchsorted(part[order], np.arange(model.parts + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            rows, asked = _stored(f"{model.folder}/{kind}-{k}", dtype), order[cuts[k] : cuts[k + 1]]
            if len(rows):
                at = np.minimum(np.searchsorted(rows["key"], keys[asked]), len(rows) - 1)
                found = rows[at]
                out[asked] = np.where(found["key"] == keys[asked], found, out[asked])
        return out

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in tb.slices(batch["text"], 2 * tb.SLICE_BYTES):
                first, second, bounds = _tokens(part)
                _, at, which = np.unique(_pair_key(first, second), return_index=True, return_inverse=True)
                v, w = first[at], second[at]
                names, back = np.unique(np.concatenate((v, w)), return_inverse=True)
                known = look_up("words", _WORD, names, names)
                before, after = known[back[: len(v)]], known[back[len(v) :]]
                n = look_up("pairs", _PAIR, _place(v, w, model.common), _pair_key(v, w))["n"].astype(float)
                seen = after["before"].astype(float)
                alone = np.maximum(seen - model.word_discounts[np.minimum(seen, 3).astype(int)], 0) / max(model.pairs, 1) + model.spare / (model.words + 1)
                d, total = model.pair_discounts, np.maximum(before["n"], 1)
                left = (d[1] * before["once"] + d[2] * before["twice"] + d[3] * before["more"]) / total
                chance = np.where(before["n"] > 0, (n - d[np.minimum(n, 3).astype(int)]) / total + left * alone, alone)
                base = (after["n"] + 1) / (model.tokens + model.words + 1)
                sums = [np.add.reduceat(x[which], bounds[:-1]) for x in ((after["n"] > 0).astype(np.int64), np.log10(base), np.log10(chance))]
                ids = batch["id"].slice(part.first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_ngrams(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text: one row per input row.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``base_score`` (by word counts alone, each one more than
    counted) and ``score`` (by the model).  A text's perplexity is
    ``10 ** (-score / n_tokens)``.  A null text is empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double"
    return texts.mapInArrow(_score(model), schema).withColumnRenamed("id", id_col)
