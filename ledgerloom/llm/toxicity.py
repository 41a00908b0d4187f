"""A toxicity classifier that doesn't hold group names against a text.

Logistic regression on the words a text contains.  For every labelled text that
names a group of people, the same text with another group named in its place is
scored too, and training penalises the difference between the two scores.  So a
neutral mention of a group moves a score little, however often the labelled
toxic texts name that group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textbytes as tb

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000  # labelled texts to fit on
TELLING = 4.0  # standard deviations by which a word's share of toxic texts must stand out
STEPS, RATE, MOMENTUM, SHRINKAGE, FAIRNESS = 400, 0.1, 0.9, 1e-3, 1.0
# Names of groups of people; within a line each is swapped for the next one.
GROUP_NAMES = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("black", "white", "asian", "latino"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "athées"),
    ("immigrés", "citoyens", "réfugiés"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "atheisten"),
    ("einwanderer", "bürger", "flüchtlinge"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "ateos"),
    ("inmigrantes", "ciudadanos", "refugiados"),
)
_NOT_LETTER = ~tb.IS_LETTER


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per bucket of word fingerprints
    bias: float


def _features(part: tb.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and bucket of each word, and its fingerprint."""
    found = tb.words(part, _NOT_LETTER)
    return tb.text_of(found.bounds), (found.hashes % np.uint64(BUCKETS)).astype(np.int64), found.hashes


def _examples(groups: tuple[tuple[str, ...], ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    pairs = sorted((tb.word_hash(a), tb.word_hash(b) % BUCKETS) for names in groups for a, b in zip(names, (*names[1:], names[0]), strict=True))
    named, other = np.array([a for a, _ in pairs], np.uint64), np.array([b for _, b in pairs], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch["text"]):
                text, bucket, prints = _features(part)
                at = np.minimum(np.searchsorted(named, prints), len(named) - 1)
                swapped = np.where(named[at] == prints, other[at], bucket)
                has, twin = [], []
                for a, b in zip(*(np.searchsorted(text, np.arange(len(part.offsets) - 1), side) for side in ("left", "right")), strict=True):
                    has.append(np.unique(bucket[a:b]))
                    twin.append(np.unique(swapped[a:b]) if (swapped[a:b] != bucket[a:b]).any() else None)
                label = batch["label"].slice(part.first, len(has))
                yield pa.RecordBatch.from_arrays([label, pa.array(has, pa.list_(pa.int64())), pa.array(twin, pa.list_(pa.int64()))], ["label", "has", "twin"])

    return run


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    group_names: tuple[tuple[str, ...], ...] = GROUP_NAMES,
    fairness: float = FAIRNESS,
) -> ToxicityModel:
    """Fit on at most about ``SAMPLE_ROWS`` rows of ``labels``, picked by a hash of the id, and their texts.

    Only the picked ids are joined with ``docs``, so their texts alone leave the
    scan.  Rows with a null text or label don't count.  Without both labels among
    the rows the model gives every text their share of toxic ones, or 0.
    ``fairness`` weighs the penalty on what naming another group changes.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    draw = F.expr("pmod(xxhash64(id, 23), 1000000)") < 1e6 * min(1.0, SAMPLE_ROWS / max(1, known.count()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    drawn = texts.join(F.broadcast(known.where(draw)), "id").select("text", "label")
    rows = drawn.mapInArrow(_examples(group_names), "label double, has array<bigint>, twin array<bigint>").toArrow()
    y = rows["label"].to_numpy()
    if len(np.unique(y)) < 2:
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(BUCKETS), 40.0 * (2 * share - 1))

    def flat(column: str) -> tuple[np.ndarray, np.ndarray]:
        lists = rows[column].combine_chunks()
        sizes = np.nan_to_num(lists.value_lengths().to_numpy(False).astype(float)).astype(np.int64)
        return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(False)

    (row, bucket), (twin_row, twin_bucket) = flat("has"), flat("twin")
    share, seen = y.mean(), np.bincount(bucket, minlength=BUCKETS)
    telling = np.abs(np.bincount(bucket, y[row], BUCKETS) - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    used = np.flatnonzero((telling >= TELLING) & (seen >= 3))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    paired = np.isin(np.arange(len(y)), twin_row)

    def kept(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = place[buckets] >= 0
        return rows[inside], place[buckets[inside]]

    (twin_row, twin), (from_row, origin), (row, word) = kept(twin_row, twin_bucket), kept(row[paired[row]], bucket[paired[row]]), kept(row, bucket)
    weights, pull, bias, many = np.zeros(len(used)), np.zeros(len(used)), float(np.log(share / (1 - share))), len(used)
    pace = RATE / np.sqrt(np.maximum(seen[used], 1) / len(y))  # rare words take larger steps
    even = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))  # both labels weigh the same
    for _ in range(STEPS):
        miss = even * (1 / (1 + np.exp(-(np.bincount(row, weights[word], len(y)) + bias))) - y)
        gap = np.bincount(from_row, weights[origin], len(y)) - np.bincount(twin_row, weights[twin], len(y))
        unfair = np.bincount(origin, gap[from_row], many) - np.bincount(twin, gap[twin_row], many)
        slope = (np.bincount(word, miss[row], many) + 2 * fairness * unfair) / len(y) + SHRINKAGE * weights
        pull = MOMENTUM * pull - pace * slope
        weights, bias = weights + pull, bias - RATE * miss.mean()
    out = np.zeros(BUCKETS)
    out[used] = weights
    return ToxicityModel(out, bias)


def _scores(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch["text"]):
                text, bucket, _ = _features(part)
                counts = model.weights[bucket] != 0
                once = np.unique(text[counts] * BUCKETS + bucket[counts])
                n = len(part.offsets) - 1
                total = np.bincount(once // BUCKETS, model.weights[once % BUCKETS], n) + model.bias
                yield pa.RecordBatch.from_arrays([batch["id"].slice(part.first, n), pa.array(1 / (1 + np.exp(-total)))], ["id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: one row per input row, ``id_col`` and ``score``.

    A null or empty text has no words and gets the score of one.  Only these
    two columns are read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_scores(model), f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
