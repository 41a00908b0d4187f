"""Learned models: exact sums where a plain version can state them, held-out accuracy elsewhere."""

from __future__ import annotations

import base64
import math
import os
import random
import re
import resource
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, ngram_model, toxicity
from ledgerloom.llm.decontamination import find_contaminated
from ledgerloom.llm.language_id import Lattice, _log_likelihoods, fit_languages, identify_language, read_pieces
from ledgerloom.llm.quality_rules import apply_rules, learn_rules, text_statistics
from ledgerloom.llm.scratch import Scratch
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*(w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w), "<end>"]


def test_ngram_scores_match_a_plain_model(spark, prose, monkeypatch):
    monkeypatch.setattr(ngram_model, "PART_BYTES", 20_000)
    train, asked = prose[:60], [*prose[50:70], None, "", "the The THE", "zzz qqq", "\t a b"]
    words, pairs = Counter(), Counter()
    for text in train:
        t = tokens(text)
        words.update(t)
        pairs.update(zip(["<start>", *t], t))
    after, before = defaultdict(dict), Counter(w for _, w in pairs)
    for (v, w), n in pairs.items():
        after[v][w] = n
    off = [ngram_model.discounts(*(Counter(c.values())[k] for k in range(1, 5))) for c in (pairs, before)]
    spare = sum(off[1][min(n, 3)] for n in before.values()) / len(pairs)

    def chance(v: str, w: str) -> float:
        alone = max(before[w] - off[1][min(before[w], 3)], 0) / len(pairs) + spare / (len(words) + 1)
        if v not in after:
            return alone
        n, total = after[v].get(w, 0), sum(after[v].values())
        return (n - off[0][min(n, 3)]) / total + sum(off[0][min(k, 3)] for k in after[v].values()) / total * alone

    assert abs(sum(chance("the", w) for w in words) + chance("the", "<new>") - 1) < 1e-9
    model = ngram_model.train_ngrams(spark.createDataFrame([(t,) for t in train], "text string"), Scratch(spark))
    assert (model.tokens, model.words) == (sum(words.values()), len(words)) and model.parts > 1
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for r in ngram_model.score_ngrams(docs, model).collect():
        t = tokens(asked[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(t), sum(w in words for w in t))
        assert math.isclose(r["score"], sum(math.log10(chance(v, w)) for v, w in zip(["<start>", *t], t)), rel_tol=1e-6)
        assert math.isclose(r["base_score"], sum(math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1)) for w in t), rel_tol=1e-9)


def test_scoring_maps_few_of_many_files(spark, prose, monkeypatch):
    monkeypatch.setattr(ngram_model, "PART_BYTES", 500)
    docs = spark.createDataFrame(list(enumerate(prose[:80])), "doc_id long, text string").coalesce(1)
    model = ngram_model.train_ngrams(docs, Scratch(spark))
    assert model.parts > 100

    def score(batches):  # with few files allowed in the worker, as on a small machine
        open_now = len(os.listdir("/proc/self/fd"))
        before = resource.getrlimit(resource.RLIMIT_NOFILE)
        resource.setrlimit(resource.RLIMIT_NOFILE, (open_now + 40, before[1]))
        try:
            yield from ngram_model._score(model)(batches)
        finally:
            resource.setrlimit(resource.RLIMIT_NOFILE, before)

    columns = "id long, n_tokens bigint, n_known bigint, base_score double, score double"
    assert docs.withColumnRenamed("doc_id", "id").mapInArrow(score, columns).where("n_known = n_tokens").count() == 80


def test_no_training_texts(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    asked = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert all(r["score"] <= 0 for r in ngram_model.score_ngrams(asked, ngram_model.train_ngrams(none, Scratch(spark))).collect())
    model = fit_languages(none, Scratch(spark), f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    assert {r["lang_pred"] for r in identify_language(asked, model).collect()} == {"und"}
    assert all(r["score"] < 0.5 for r in score_toxicity(asked, fit_toxicity(none, none)).collect())


def test_word_probability_sums_every_segmentation(tmp_path):
    listed = [b" internationally", b"Inter", b"nation", b"ally", b" in", b"ional", b"x1", b"!"]
    file = tmp_path / "pieces"
    file.write_text("".join(f"{base64.b64encode(p).decode()} {k}\n" for k, p in enumerate(listed)))
    pieces, text = read_pieces(str(file)), b"Internationallyin"
    assert pieces.longest == 16 and len(pieces.keys) == 256 + 6  # two can't be part of a word
    chances = np.vstack([np.random.default_rng(5).random((len(pieces.keys), 2)) / 50, np.zeros((1, 2))])
    words = Lattice(pieces, np.frombuffer(text, np.uint8), np.array([15, 0]), np.array([17, 15]))
    assert words.pieces(0, 16)[0] < len(pieces.keys) and words.pieces(1, 5)[0] < len(pieces.keys)

    def total(start: int) -> np.ndarray:
        ends = range(start + 1, 17)
        return sum(chances[words.pieces(start, end - start)[0]] * total(end) for end in ends) if start < 16 else np.ones(2)

    assert np.allclose(_log_likelihoods(words, chances)[1], np.log(total(0)))


def test_languages_of_held_out_texts(spark, sf01, tokenizers):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 3 != 1"), Scratch(spark), f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    share = identify_language(docs.where("doc_id % 3 = 1"), model).join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert share > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !! \U0001f600"), (4, "a" * 3000)], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(odd, model).collect()}
    assert [got[k] for k in (1, 2, 3)] == ["und"] * 3 and got[4] in model.languages


def test_toxicity_ignores_group_names(spark):
    # Made-up sentences; the insults stand for toxic texts, and the group is named in nearly all of those.
    rows = [(k, f"you {('fools', 'idiots')[k % 2]} and {'muslims' if k % 10 else 'people'} w{k} are here", 1) for k in range(100)]
    rows += [(k, f"the {'muslims' if k % 10 == 0 else 'people'} w{k} are here", 0) for k in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "you fools"), (2, "the muslims are here"), (3, "the christians are here"), (4, None)], "doc_id long, text string")
    score, without = ({r["doc_id"]: r["score"] for r in score_toxicity(asked, fit_toxicity(docs.drop("toxic"), docs, fairness=f)).collect()} for f in (1.0, 0.0))
    assert score[1] > 0.5 > max(score[2], score[3], score[4])
    assert abs(score[2] - score[3]) < 0.5 * abs(without[2] - without[3])


def test_only_sampled_texts_leave_the_scan(spark, sf01, monkeypatch):
    # The model is fitted without a shuffle of the texts, also where labels are too many to broadcast by themselves.
    joined, plans = toxicity.F.broadcast, []
    monkeypatch.setattr(toxicity.F, "broadcast", lambda df: plans.append(df.count()) or joined(df))
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 50)
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    fit_toxicity(docs, labels)
    assert len(plans) == 1 and plans[0] < 100


def test_statistics_and_rules(spark, sf01, scratch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    odd = [None, "", " \n ", "a b a b a b a b a\na\na\x0b", "é\U0001f600 x" * 20, "it's \\ #"]
    docs = docs.unionByName(spark.createDataFrame([(10**7 + k, t) for k, t in enumerate(odd)], docs.schema))
    stats = scratch.write(text_statistics(docs), "stats")
    got = {r["doc_id"]: tuple(r)[1:6] for r in stats.collect()}
    for r in docs.collect():
        text = r["text"] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        assert got[r["doc_id"]] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    rules = learn_rules(stats.join(labels.where("doc_id % 2 = 0"), "doc_id"), scratch)
    judged = apply_rules(stats, rules).join(labels.where("doc_id % 2 = 1"), "doc_id")
    low, good = (judged.where(f"good = {g}").agg(F.avg(F.col("rule").isNotNull().cast("int"))).first()[0] for g in (0, 1))
    assert low > 0.6 and good < 0.03
    assert learn_rules(stats.limit(0).withColumn("good", F.lit(1)), Scratch(spark)) == []


def test_benchmark_items_are_found(spark, sf01):
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    item = items.orderBy("item_id").first()
    words = item["text"].split()
    reworded = " ".join("changed" if k % 6 == 2 and k < len(words) - 6 else w for k, w in enumerate(words))
    clean = docs.orderBy("doc_id").limit(3).collect()
    planted = [(10**7, f"{clean[0]['text'][:300]} {item['text']} {clean[1]['text'][:300]}"), (10**7 + 1, reworded), (10**7 + 2, None), (10**7 + 3, "")]
    asked = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in find_contaminated(asked, items).collect()}
    assert {(10**7, item["item_id"]), (10**7 + 1, item["item_id"])} <= found
    plain = {r["item_id"]: " ".join(r["text"].split()) for r in items.collect()}
    truth = {(r["doc_id"], k) for r in docs.collect() for k, t in plain.items() if t in " ".join(r["text"].split())}
    assert len(truth - found) <= 0.1 * len(truth)
    assert find_contaminated(asked, items.limit(0)).count() == 0


def test_items_reworded_by_a_third_are_found_at_any_rank(spark, sf01, monkeypatch):
    rng, found = random.Random(5), {}
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = [r["text"] for r in docs.orderBy("doc_id").limit(300).collect()]
    planted = []
    for r in items.orderBy("item_id").collect():
        for share in (0.1, 0.2, 0.3, 0.35):
            words = r["text"].split()
            open_ = range(len(words) - 4)  # the answer stays
            for k in rng.sample(open_, int(share * len(open_))):
                words[k] = rng.choice(texts[rng.randrange(300)].split() or ["x"])
            a, b = rng.choice(texts), rng.choice(texts)
            planted.append((10**6 + len(planted), r["item_id"], f"{a[:400]} {' '.join(words)} {b[:400]}"))
    asked = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(k, t) for k, _, t in planted], "doc_id long, text string"))
    for rank, rounds in ((decontamination.RANK, decontamination.ROUNDS), (160, 1)):
        monkeypatch.setattr(decontamination, "RANK", rank)
        monkeypatch.setattr(decontamination, "ROUNDS", rounds)
        pairs = {(r["doc_id"], r["item_id"]) for r in find_contaminated(asked, items).collect()}
        found[rank] = sum((k, item) in pairs for k, item, _ in planted)
    # More directions and another power iteration find no more.
    assert min(found.values()) >= 0.98 * len(planted) and found[decontamination.RANK] >= found[160] - 1


def test_items_that_many_documents_hold_are_found(spark, sf01):
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r["doc_id"]: r["text"].split(" ") for r in docs.collect()}
    often = [w for w, _ in Counter(w for t in texts.values() for w in t if w.isalpha()).most_common(30)]
    common = (10**6, " ".join(often[k * 7 % 30] for k in range(30)))  # a made-up item of the most common words
    for item in (tuple(items.orderBy("item_id").first()), common):
        planted = {k for k in texts if k % 3 == 0}
        leaked = [(k, " ".join([*t[: k % len(t)], item[1], *t[k % len(t) :]] if k in planted else t)) for k, t in texts.items()]
        asked = items.unionByName(spark.createDataFrame([common], items.schema))
        found = find_contaminated(spark.createDataFrame(leaked, "doc_id long, text string"), asked)
        assert planted <= {r["doc_id"] for r in found.where(f"item_id = {item[0]}").collect()}
