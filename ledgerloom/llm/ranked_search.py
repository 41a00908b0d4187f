"""The highest-ranking documents for each of a set of queries, by the words they share.

A document's score for a query adds up, over the query's terms that it holds, how
rare the term is and how much of the document it makes up.  Spark counts the
terms once over all documents; then every task ranks its own ones.  It lays the
documents out as one bitmap per term, reads from these which of a query's terms
each document holds, and groups the documents by that mask.  A mask's terms bound
what any of its documents can score, so masks are taken from the highest bound
down, until the next one can't reach the best documents found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb

TOP = 10
BLOCK_QUERIES = 20_000  # queries that one pass over the documents answers
GROUP_QUERIES = 64  # queries whose terms are laid out together
GROUP_TEXTS = 2048
_BYTE = np.arange(256)
# Terms are runs of ASCII letters and digits and of all other characters than ASCII.
NOT_TERM = ~(tb.IS_LETTER | (_BYTE >= 48) & (_BYTE <= 57))
Batches = Iterator[pa.RecordBatch]


@dataclass
class _Queries:
    ids: pa.Array
    terms: np.ndarray  # fingerprints of all queries' terms, sorted
    of: list[np.ndarray]  # each query's terms, as places in terms


@dataclass
class _Corpus:
    documents: int  # with a term
    tokens: int
    weights: np.ndarray  # by term


def _terms_of(part: tb.Slice, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The length of each text in terms; which text holds which of the given terms how often."""
    found = tb.words(part, NOT_TERM)
    at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == found.hashes)
    cell, times = np.unique(tb.text_of(found.bounds)[hit] * len(terms) + at[hit], return_counts=True)
    return np.diff(found.bounds), cell // len(terms), cell % len(terms), times


def _count(terms: np.ndarray) -> Callable[[Batches], Batches]:
    """Documents per term, then the documents with any term, and their terms with repeats."""

    def run(batches: Batches) -> Batches:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in tb.slices(batch["text"]):
                sizes, _, term, _ = _terms_of(part, terms)
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    return run


def _masks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents by distinct mask: an example of each mask, documents in the order of masks, and where each mask ends."""
    packed = np.packbits(held, axis=0)
    which = np.zeros(held.shape[1], np.int64)
    for first in range(0, len(packed), 4):  # 32 terms at a time
        bits = np.zeros(held.shape[1], np.int64)
        for row in packed[first : first + 4]:
            bits = bits << 8 | row
        which = np.unique(which << 32 | bits, return_inverse=True)[1]
    order = np.argsort(which, kind="stable")
    ends = np.cumsum(np.bincount(which))
    return order[ends - 1], order, ends


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.rows = top, []

    @property
    def least(self) -> int:
        """A score below which no document gets in any more."""
        return self.rows[-1][0] if len(self.rows) == self.top else 1

    def add(self, scores: np.ndarray, documents: np.ndarray, ids: pa.Array, by_id: np.ndarray) -> None:
        """``by_id`` ranks the documents by id, for equal scores."""
        good = np.flatnonzero(scores >= self.least)
        good = good[np.lexsort((by_id[documents[good]], -scores[good]))[: self.top]]
        if len(good):
            rows = [*self.rows, *((int(scores[k]), ids[int(documents[k])].as_py()) for k in good)]
            self.rows = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1]))[: self.top]


def _rank(queries: _Queries, corpus: _Corpus, top: int) -> Callable[[Batches], Batches]:
    groups = []
    for first in range(0, len(queries.of), GROUP_QUERIES):
        of = queries.of[first : first + GROUP_QUERIES]
        used = np.unique(np.concatenate(of))
        groups.append((first, used, [np.searchsorted(used, terms) for terms in of]))

    def texts(part: tb.Slice) -> Iterator[tb.Slice]:
        for k in range(0, len(part.offsets) - 1, GROUP_TEXTS):
            offsets = part.offsets[k : k + GROUP_TEXTS + 1]
            yield tb.Slice(part.first + k, part.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def run(batches: Batches) -> Batches:
        best, kind = [_Best(top) for _ in queries.of], pa.null()
        for batch in batches:
            kind = batch["id"].type
            by_id = np.empty(len(batch), np.int64)
            by_id[pc.sort_indices(batch["id"]).to_numpy()] = np.arange(len(batch))
            for part in (x for whole in tb.slices(batch["text"], 4 * tb.SLICE_BYTES) for x in texts(whole)):
                sizes, text, term, times = _terms_of(part, queries.terms)
                spread = 10 + 90 * sizes * corpus.documents // corpus.tokens
                share = (1_000_000_000 * times // (1000 * times + 8 * spread[text])).astype(np.int32)
                for first, used, of in groups:
                    at = np.minimum(np.searchsorted(used, term), len(used) - 1)
                    mine = used[at] == term
                    shares = np.zeros((len(used), len(sizes)), np.int32)
                    shares[at[mine], text[mine]] = share[mine]
                    weights = corpus.weights[used]
                    highest = weights * shares.max(axis=1)
                    for k, terms in enumerate(of, first):
                        held = shares[terms] > 0
                        if highest[terms].sum() < best[k].least:
                            continue
                        example, order, ends = _masks(held)
                        bounds = highest[terms] @ held[:, example]
                        begins, done = np.append(0, ends[:-1]), 0
                        falling = np.argsort(-bounds, kind="stable")
                        while done < len(falling) and bounds[falling[done]] >= best[k].least:
                            taken = falling[done : done + max(top, done)]  # twice as many each time
                            taken = taken[bounds[taken] >= best[k].least]
                            documents = np.concatenate([order[begins[m] : ends[m]] for m in taken])
                            best[k].add(weights[terms] @ shares[np.ix_(terms, documents)], part.first + documents, batch["id"], by_id)
                            done += len(taken)
        found = [(k, score, name) for k, b in enumerate(best) for score, name in b.rows]
        if not found:
            return
        which, scores, names = zip(*found, strict=True)
        which = pa.array(which, pa.int64())
        yield pa.RecordBatch.from_arrays([which, queries.ids.take(which), pa.array(names, kind), pa.array(scores, pa.int64())], ["query", "name", "id", "score"])

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents for every row of ``queries``, out of all rows of ``docs``.

    Returns ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``, a whole
    number above 0; equal scores go by id, nulls last.  A term counts once per
    query, in lower case.  Its weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))``
    for ``df`` of ``N`` documents holding it; it adds the weight times a share
    that grows with its repeats and falls with the document's length.  Null
    texts and queries, and those without a term, match nothing.  Each repeated
    row of either table counts by itself.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("name"), F.col(query_text_col).alias("text")).dropna(subset=["text"])
    id_kind, name_kind = (df.schema[c].dataType.simpleString() for df, c in ((texts, "id"), (asked, "name")))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    out = texts.limit(0).selectExpr(f"cast(null as {name_kind}) name", "0 rank", "id", "0L score")
    for block in range(blocks):
        rows = asked.where(F.expr(f"pmod(xxhash64(text, name), {blocks}) = {block}")).toArrow().combine_chunks()
        hashes = [np.unique(found.hashes[a:b]) for part in tb.slices(rows["text"]) for found in [tb.words(part, NOT_TERM)] for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        some = [k for k, h in enumerate(hashes) if len(h)]
        if not some:
            continue
        terms = np.unique(np.concatenate([hashes[k] for k in some]))
        ids = pa.concat_arrays(rows["name"].chunks).take(pa.array(some))
        counted = texts.mapInArrow(_count(terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()  # a row per term
        n = np.zeros(len(terms) + 2, np.int64)
        n[counted["term"]] = counted["n"]
        if not n[-1]:
            continue
        corpus = _Corpus(int(n[-2]), int(n[-1]), np.floor(1000 * np.log((2 * n[-2] + 2) / (2 * n[:-2] + 1))).astype(np.int64))
        model = _Queries(ids, terms, [np.searchsorted(terms, hashes[k]) for k in some])
        found = texts.mapInArrow(_rank(model, corpus, top), f"query bigint, name {name_kind}, id {id_kind}, score bigint")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        out = out.unionByName(found.withColumn("rank", rank).where(F.col("rank") <= top).select("name", "rank", "id", "score"))
    return out.select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
