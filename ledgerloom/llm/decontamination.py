"""Find documents that hold items of a benchmark, word for word or reworded.

Latent semantic retrieval.  Documents are read as overlapping passages of
words, weighted by TF-IDF over the telling words that the benchmark uses.  How
common a word is counts over distinct surroundings, so that copies of an item
don't make its words common, and every item keeps its rarest words.  A randomised
singular value decomposition of all passages, whose products Spark adds up,
gives the directions in which these words occur together; passages and items
are compared by their cosine there.  Each candidate is then settled on its
words: by the longest common subsequence of the item and the text around the
passage, and for reworded items also by the item's answer, its closing words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb

PASSAGE, STRIDE = 24, 12  # words
RANK, SPARE, ROUNDS = 96, 8, 0
LEAST_COSINE = 0.4
SAME, REWORDED = 0.8, 0.55  # share of an item's words in the common subsequence; the second asks for the answer too
ANSWER = 4  # words
COMMON = 0.01  # words in a larger share of passages tell nothing of their subject
RAREST = 4  # words that every item keeps, however common they are
AROUND = 3  # words on either side that make up a word's surroundings
BLOCK_ITEMS = 2000  # benchmark items searched for at a time
_NOT_LETTER = ~tb.IS_LETTER
Batches = Iterator[pa.RecordBatch]


@dataclass
class _Items:
    ids: list[object]
    words: list[np.ndarray]  # each item's word fingerprints in order
    terms: np.ndarray  # all of them, sorted
    weights: np.ndarray  # by term
    latent: np.ndarray  # term by direction
    places: np.ndarray  # item by direction, of length 1
    holds: np.ndarray  # item by term, whether it has it
    needed: np.ndarray  # by item, terms that a passage inside it must share


def _passages(part: tb.Slice, terms: np.ndarray) -> tuple[tb.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice; which term stands how often in which passage; and where passages begin.

    A passage of text t that begins at its k-th stride also covers the next one.
    """
    found = tb.words(part, _NOT_LETTER)
    strides = np.maximum(-(-np.diff(found.bounds) // STRIDE), 1)
    first = np.append(0, np.cumsum(strides))
    at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == found.hashes)
    text = tb.text_of(found.bounds)[hit]
    inside = (hit - found.bounds[text]) // STRIDE
    passage = np.concatenate([first[text] + inside - k for k in range(PASSAGE // STRIDE)])
    keep = np.concatenate([inside >= k for k in range(PASSAGE // STRIDE)])
    cell, times = np.unique(passage[keep] * len(terms) + np.tile(at[hit], PASSAGE // STRIDE)[keep], return_counts=True)
    return found, cell // len(terms), cell % len(terms), times, first


def _surroundings(terms: np.ndarray) -> Callable[[Batches], Batches]:
    """A fingerprint of the words around each occurrence of a term, and around each stride's first word as one more term."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in tb.slices(batch["text"]):
                found = tb.words(part, _NOT_LETTER)
                text = tb.text_of(found.bounds)
                at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
                hit = np.flatnonzero(terms[at] == found.hashes)
                begins = np.flatnonzero((np.arange(len(text)) - found.bounds[text]) % STRIDE == 0)
                place = np.append(hit, begins)
                low, high = found.bounds[text[place]], found.bounds[text[place] + 1] - 1
                around = np.zeros(len(place), np.uint64)
                for k in range(-AROUND, AROUND + 1):
                    around = around * np.uint64(0x9FB21C651E98DF25) + found.hashes[np.clip(place + k, low, high)]
                term = np.append(at[hit], np.full(len(begins), len(terms)))
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(around.view(np.int64))], ["term", "around"])

    return run


def _sum_runs(rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The sum of each run of rows, by adding neighbours until a run is one row."""
    while len(rows) > len(begin):
        size = np.diff(np.append(begin, len(rows)))
        place = np.arange(len(rows)) - np.repeat(begin, size)
        even = np.flatnonzero(place % 2 == 0)
        paired = np.flatnonzero(place[even] + 1 < np.repeat(size, (size + 1) // 2))
        halved = rows[even]
        halved[paired] += rows[even[paired] + 1]
        rows, begin = halved, np.append(0, np.cumsum((size + 1) // 2)[:-1])
    return rows


def _project(passage: np.ndarray, term: np.ndarray, values: np.ndarray, onto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of (passages by terms) @ onto for the passages that have a term, and which these are."""
    if not len(passage):
        return np.zeros(0, np.int64), np.zeros((0, onto.shape[1]), np.float32)
    begin = np.flatnonzero(np.append(True, np.diff(passage) > 0))
    return passage[begin], _sum_runs(onto[term] * values[:, None], begin)


def _multiply(terms: np.ndarray, weights: np.ndarray, onto: np.ndarray) -> Callable[[Batches], Batches]:
    """Aᵀ(A @ onto) for the TF-IDF matrix A of the task's passages, a row per term."""

    def run(batches: Batches) -> Batches:
        total = np.zeros(onto.shape, np.float32)
        for batch in batches:
            for part in tb.slices(batch["text"]):
                _, passage, term, times, _ = _passages(part, terms)
                values = (times * weights[term]).astype(np.float32)
                which, rows = _project(passage, term, values, onto)
                order = np.argsort(term, kind="stable")
                back = rows[np.searchsorted(which, passage[order])] * values[order, None]
                begin = np.flatnonzero(np.diff(term[order], prepend=-1))
                if len(begin):
                    total[term[order][begin]] += _sum_runs(back, begin)
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([total[k].tobytes() for k in some], pa.binary())], ["term", "row"])

    return run


def _add_rows(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(r, np.float32) for r in table["row"].to_pylist()], axis=0, dtype=np.float64)
    return pa.table({"term": table["term"].slice(0, 1), "row": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _common_length(item: np.ndarray, words: np.ndarray) -> int:
    """The length of the longest common subsequence."""
    best = np.zeros(len(words) + 1, np.int32)
    for word in item:
        best[1:] = np.maximum(best[1:], best[:-1] + (words == word))
        best = np.maximum.accumulate(best)
    return int(best[-1])


def _find(items: _Items) -> Callable[[Batches], Batches]:
    def settle(item: np.ndarray, near: np.ndarray) -> float:
        """The share of the item that ``near`` holds in order, or 0 where that doesn't settle it."""
        if np.isin(item, near).mean() < REWORDED:
            return 0.0
        share = _common_length(item, near) / len(item)
        answer = item[-ANSWER:]
        answered = share >= REWORDED and any((near[k : k + len(answer)] == answer).all() for k in range(len(near) - len(answer) + 1))
        return share if share >= SAME or answered else 0.0

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in tb.slices(batch["text"]):
                found, passage, term, times, first = _passages(part, items.terms)
                which, rows = _project(passage, term, (times * items.weights[term]).astype(np.float32), items.latent)
                rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
                row, item = np.nonzero(rows @ items.places.T >= LEAST_COSINE)
                begin, size = np.searchsorted(passage, which[row]), np.searchsorted(passage, which[row], "right")
                size -= begin
                stops = np.cumsum(size)
                entry = np.arange(size.sum()) + np.repeat(begin - stops + size, size)
                shared = np.bincount(np.repeat(np.arange(len(row)), size), items.holds[np.repeat(item, size), term[entry]], len(row))
                likely = shared >= items.needed[item]
                row, item = row[likely], item[likely]
                text = np.searchsorted(first, which[row], "right") - 1
                out: dict[tuple[int, int], float] = {}
                for t, p, i in zip(text.tolist(), which[row].tolist(), item.tolist(), strict=True):
                    words, begin = items.words[i], found.bounds[t] + (p - first[t]) * STRIDE
                    if out.get((t, i), 0) < 1:
                        near = found.hashes[max(found.bounds[t], begin - len(words)) : min(found.bounds[t + 1], begin + PASSAGE + len(words))]
                        if share := settle(words, near):
                            out[t, i] = max(share, out.get((t, i), 0))
                ids = batch["id"].take(pa.array([part.first + t for t, _ in out], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i in out], pa.int64()), pa.array(list(out.values()), pa.float64())], ["id", "item", "share"])

    return run


def _fit(texts: DataFrame, ids: list[object], words: list[np.ndarray]) -> _Items:
    terms = np.unique(np.concatenate(words))
    counted = texts.mapInArrow(_surroundings(terms), "term bigint, around bigint").groupBy("term").agg(F.approx_count_distinct("around").alias("n")).toPandas()
    counts = np.zeros(len(terms) + 1)
    counts[counted["term"]] = counted["n"]
    passages, counts = counts[-1], counts[:-1] * (PASSAGE // STRIDE)  # each word lies in so many passages
    telling = counts <= max(COMMON * passages, PASSAGE // STRIDE)
    for w in words:
        own = np.searchsorted(terms, np.unique(w))
        telling[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    terms, weights = terms[telling], np.log1p(passages / (counts[telling] + 1)) + 1e-3
    width = min(RANK + SPARE, len(terms))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(terms), width)))[0].astype(np.float32)
    for _ in range(ROUNDS + 1):
        parts = texts.mapInArrow(_multiply(terms, weights, basis), "term bigint, row binary")
        summed = parts.groupBy("term").applyInArrow(_add_rows, "term bigint, row binary").toPandas()  # a row per term
        product = np.zeros(basis.shape)
        for k, row in zip(summed["term"], summed["row"], strict=True):
            product[k] = np.frombuffer(row, np.float32)
        left, size, _ = np.linalg.svd(product, full_matrices=False)
        basis = left.astype(np.float32)
    latent = basis[:, : min(RANK, int((size > 0).sum()) or 1)]
    at = [np.unique(np.searchsorted(terms, w[np.isin(w, terms)]), return_counts=True) for w in words]
    places = np.vstack([(n * weights[k]) @ latent[k] for k, n in at]).astype(np.float32)
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    holds = np.zeros((len(words), len(terms)), np.bool_)
    for k, (term, _) in enumerate(at):
        holds[k, term] = True
    # The passage that lies best covers this much of an item; half of its terms may be reworded.
    covered = np.minimum(1, (PASSAGE - STRIDE / 2) / np.array([len(w) for w in words]))
    return _Items(ids, words, terms, weights, latent, places, holds, np.maximum(1, 0.5 * covered * holds.sum(axis=1)))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it.

    Returns ``id_col``, ``item_col`` and ``share`` (of the item's words, found
    in order), one row per row of ``docs`` and item; clean documents have none.
    Items are read ``BLOCK_ITEMS`` at a time.  Null texts and items, and items
    without a word, match nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    blocks, out = -(-items.count() // BLOCK_ITEMS), None
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(text), {blocks}) = {block}")).toArrow()
        words = [found.hashes[a:b] for part in tb.slices(rows["text"]) for found in [tb.words(part, _NOT_LETTER)] for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        some = [k for k, w in enumerate(words) if len(w)]
        if not some:
            continue
        model = _fit(texts, some, [words[k] for k in some])
        named = docs.sparkSession.createDataFrame([(k, rows["item"][i].as_py()) for k, i in enumerate(some)], f"item bigint, name {items.schema['item'].dataType.simpleString()}")
        found = texts.mapInArrow(_find(model), f"id {texts.schema['id'].dataType.simpleString()}, item bigint, share double")
        found = found.join(F.broadcast(named), "item").select(F.col("id").alias(id_col), F.col("name").alias(item_col), "share")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return texts.limit(0).select(F.col("id").alias(id_col), F.lit(None).cast(items.schema["item"].dataType).alias(item_col), F.lit(0.0).alias("share"))
    return out
