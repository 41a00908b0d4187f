"""Language identification by unigram pieces, summed over every segmentation.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its bytes gives without listing them; a text's is the product
over its words.  The piece probabilities are fitted by expectation
maximisation: Spark counts each language's words, and every round adds up, over
all segmentations of all words, how often each piece is expected.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb
from ledgerloom.llm.scratch import Scratch

UNKNOWN = "und"
LONGEST_WORD = 48  # bytes; a longer word is learned and scored in runs of so many
SAMPLE_ROWS = 6000  # labelled texts per language to fit on
ROUNDS = 3
_SCALE = 16.0  # per byte, keeps long words' probabilities in range
_NOT_LETTER = ~tb.IS_LETTER
_BASE = np.uint64(0x9E3779B97F4A7C15)  # of the polynomial that gives each piece its key


@dataclass
class Pieces:
    keys: np.ndarray  # sorted 64-bit fingerprints
    longest: int  # bytes


def read_pieces(path: str) -> Pieces:
    """The vocabulary's pieces that words can hold, in lower case, and all single bytes.

    Words are letters led by a space, so pieces with other characters never
    match and are left out.
    """
    with open(path, "rb") as file:
        found = {base64.b64decode(line.split()[0]).lower() for line in file if line.strip()}
    found = {p for p in found if p.removeprefix(b" ") and tb.IS_LETTER[list(p.removeprefix(b" "))].all()}
    found |= {bytes([b]) for b in range(256)}
    keys = []
    for piece in found:
        key = 0
        for byte in piece:
            key = (key * int(_BASE) + byte + 1) % 2**64
        keys.append(key)
    return Pieces(np.unique(np.array(keys, np.uint64)), max(map(len, found)))


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as runs of at most ``LONGEST_WORD`` bytes: each run's word, start and end."""
    runs = -(-(ends - starts) // LONGEST_WORD)
    word = np.repeat(np.arange(len(starts)), runs)
    begin = starts[word] + LONGEST_WORD * (np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs))
    return word, begin, np.minimum(begin + LONGEST_WORD, ends[word])


class Lattice:
    """All pieces inside given words, longest word first, each word led by a space."""

    def __init__(self, known: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.sizes = ends - starts + 1
        self.order = np.argsort(-self.sizes, kind="stable")
        self.sizes = self.sizes[self.order]
        width = int(self.sizes[0]) if len(starts) else 0
        cells = np.zeros((len(starts), width), np.uint8)
        cells[:, :1] = 32
        row = np.repeat(np.arange(len(starts)), self.sizes - 1)
        column = np.arange(len(row)) - np.repeat(np.cumsum(self.sizes - 1) - self.sizes + 1, self.sizes - 1)
        cells[row, column + 1] = tb.LOWER[data[starts[self.order][row] + column]]
        self._keys, self.longest, self.width = known.keys, known.longest, width
        self._rows = len(starts) - np.searchsorted(self.sizes[::-1], np.arange(width + 2))
        self._sums = [np.zeros(len(starts), np.uint64)]  # per place, the polynomial of all bytes before it
        for place in range(width):
            n = self.rows(place + 1)
            self._sums.append(self._sums[place][:n] * _BASE + cells[:n, place] + np.uint64(1))
        self._powers = np.cumprod(np.append(np.uint64(1), np.full(known.longest, _BASE)))

    def rows(self, end: int) -> int:
        """How many words have at least ``end`` bytes."""
        return int(self._rows[end])

    def pieces(self, start: int, size: int) -> np.ndarray:
        """The index of each word's piece at these bytes; the number of pieces where there is none."""
        n = self.rows(start + size)
        key = self._sums[start + size][:n] - self._sums[start][:n] * self._powers[size]
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, at, len(self._keys))


def _log_likelihoods(lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """Each word's log probability per language; ``chances`` has a row per piece and a last one of zeros."""
    n, languages = len(lattice.sizes), chances.shape[1]
    ahead = {0: np.ones((n, languages))}
    out = np.zeros((n, languages))
    for start in range(lattice.width):
        here = ahead.pop(start)
        done = slice(lattice.rows(start + 1), lattice.rows(start))
        out[done] = here[done]
        for size in range(1, min(lattice.longest, lattice.width - start) + 1):
            ids = lattice.pieces(start, size)
            into = ahead.setdefault(start + size, np.zeros((lattice.rows(start + size), languages)))
            into += here[: len(ids)] * chances[ids] * _SCALE**size
    if n:
        last = ahead[lattice.width]
        out[: len(last)] = last
    logs = np.empty_like(out)
    logs[lattice.order] = np.log(out) - lattice.sizes[:, None] * np.log(_SCALE)
    return logs


def _expected_counts(lattice: Lattice, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected over all segmentations; ``chances`` for one language, words seen ``times``."""
    n, width = len(lattice.sizes), lattice.width
    ids = {(i, k): lattice.pieces(i, k) for i in range(width) for k in range(1, min(lattice.longest, width - i) + 1)}
    before, after = np.zeros((width + 1, n)), np.zeros((width + 1, n))
    before[0] = 1
    after[lattice.sizes, np.arange(n)] = 1
    for (i, k), at in ids.items():
        before[i + k, : len(at)] += before[i, : len(at)] * chances[at] * _SCALE**k
    for (i, k), at in reversed(ids.items()):
        after[i, : len(at)] += after[i + k, : len(at)] * chances[at] * _SCALE**k
    weight = times[lattice.order] / after[0]
    out = np.zeros(len(chances))
    for (i, k), at in ids.items():
        share = before[i, : len(at)] * chances[at] * _SCALE**k * after[i + k, : len(at)] * weight[: len(at)]
        out += np.bincount(at, share, len(chances))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # piece by language, and a last row of zeros
    prior: np.ndarray


def _sum_expected(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(model.chances)
        for batch in batches:
            lang, n = np.array(batch["lang"].to_pylist()), batch["n"].to_numpy()
            for k, name in enumerate(model.languages):
                of = np.flatnonzero(lang == name)
                data, offsets = tb.buffers(batch["word"].take(pa.array(of)))
                word, begin, end = _runs(offsets[:-1], offsets[1:])
                by_size = np.argsort(end - begin, kind="stable")  # words of like sizes share a lattice
                for first in range(0, len(by_size), 4000):
                    rows = by_size[first : first + 4000]
                    total[:, k] += _expected_counts(Lattice(model.pieces, data, begin[rows], end[rows]), model.chances[:, k], n[of[word[rows]]])
        piece, k = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(total[piece, k])], ["piece", "k", "n"])

    return run


def fit_languages(labelled: DataFrame, scratch: Scratch, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most about ``SAMPLE_ROWS`` texts of each language, picked by a hash of the id.

    Rows without a text or language don't count.  ``vocabulary`` is a file of
    base64 pieces, one a line.  No labelled rows give a model without languages.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, pieces = sorted(counts), read_pieces(vocabulary)
    chances = np.vstack([np.full((len(pieces.keys), len(languages)), 1 / len(pieces.keys)), np.zeros((1, len(languages)))])
    prior = np.array([counts[x] for x in languages], float) / max(1, sum(counts.values()))
    model = LanguageModel(languages, pieces, chances, prior)
    if not languages:
        return model
    draw = F.expr("pmod(xxhash64(id, 17), 1000000)")
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SAMPLE_ROWS / n) * 1e6)))
    letters = F.explode(F.regexp_extract_all("text", F.lit(r"([A-Za-z\x{80}-\x{10FFFF}]+)")))
    words = known.where(draw < share[F.col("lang")]).select("lang", letters.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = scratch.write(words, "words")
    for _ in range(ROUNDS):
        summed = words.mapInArrow(_sum_expected(model), "piece bigint, k bigint, n double").groupBy("piece", "k").agg(F.sum("n").alias("n"))
        found = summed.toPandas()  # a row per piece and language at most
        counted = np.zeros_like(chances)
        counted[found["piece"], found["k"]] = found["n"]
        counted[:-1] += 0.1
        model.chances = counted / counted.sum(axis=0)
        model.chances[-1] = 0
    scratch.drop("words")
    return model


def _identify(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch["text"], 2 * tb.SLICE_BYTES):
                found = tb.words(part, _NOT_LETTER)
                n = len(part.offsets) - 1
                ascii_letter = np.append(0, np.cumsum(tb.IS_LETTER[part.data] & (part.data < 128)))
                lettered = ascii_letter[part.offsets[1:]] > ascii_letter[part.offsets[:-1]]
                for k in np.flatnonzero(~lettered & (np.diff(part.offsets) > 0)):
                    lettered[k] = any(c.isalpha() for c in batch["text"][part.first + int(k)].as_py())
                score = np.tile(np.log(np.maximum(model.prior, 1e-300)), (n, 1))
                if len(found.starts) and model.languages:
                    _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                    word, begin, end = _runs(found.starts[first], found.ends[first])
                    logs = _log_likelihoods(Lattice(model.pieces, part.data, begin, end), model.chances)
                    logs = np.add.reduceat(logs, np.searchsorted(word, np.arange(len(first))))[which]
                    sums = np.vstack([np.zeros(logs.shape[1]), np.cumsum(logs, axis=0)])
                    score += sums[found.bounds[1:]] - sums[found.bounds[:-1]]
                if model.languages:
                    best = score.argmax(axis=1)
                    sure = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
                else:
                    best, sure = np.zeros(n, int), np.zeros(n)
                best[~lettered], sure[~lettered] = len(names) - 1, 0
                yield pa.RecordBatch.from_arrays([batch["id"].slice(part.first, n), pa.array(names[best], pa.string()), pa.array(sure)], ["id", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text, with its posterior probability.

    Returns one row per input row: ``id_col``, ``lang_pred``, ``score``.  A
    text that is null or has no letter is ``und`` with score 0.  Ties go to the
    language that sorts first.  Only these two columns are read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(_identify(model), schema).withColumnRenamed("id", id_col)
