"""Ranked search, similar vectors and the conversation trie against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerloom.llm import prefix_trie
from ledgerloom.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs: list[tuple], query: str | None, top: int = 10) -> list[tuple[int, int]]:
    counted = [(name, Counter(terms(text))) for name, text in docs if terms(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for name, c in counted:
        spread = 10 + 90 * sum(c.values()) * n // total
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for _, x in counted) + 1))) for t in set(terms(query)) if t in c}
        score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * spread)) for t, w in weight.items())
        if score:
            found.append((-score, name is None, name))
    return [(name, -score) for score, _, name in sorted(found)[:top]]


def test_rankings_match_scoring_every_document(spark):
    rng = random.Random(2)
    words = [f"{c}{k}é" for k in range(40) for c in "aB"]
    texts: list[str | None] = [None, "", "?!", "a0é", "A0É", "b1é-b1é a0é" * 5000]
    texts += [" ".join(rng.choices(words, weights=range(1, 81), k=rng.choice((1, 5, 30, 200)))) for _ in range(300)]
    docs = [(k, t) for k, t in enumerate(texts)] + [(k + 1000, texts[40]) for k in range(60)] + [(None, texts[40]), (7, texts[7])]
    queries = [(k, " ".join(rng.sample(words, k=min(80, 1 + 3 * k)))) for k in range(25)] + [(90, None), (91, "--"), (92, "unseen"), (3, texts[40]), (None, "a0é a0é")]
    table = spark.createDataFrame([(*d, 1, 1, "x") for d in docs], "doc_id long, text string, score int, rank int, name string").repartition(5)
    got = rank_documents(table, spark.createDataFrame(queries, "item_id long, text string")).collect()
    want = Counter((item, k, *found) for item, text in queries for k, found in enumerate(best_documents(docs, text), 1))
    assert Counter((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in got) == want


def test_no_documents_or_queries_rank_nothing(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def groups_of(rows: list[tuple], least: float = 0.9) -> Counter:
    """Links and groups by comparing all pairs; ``rows`` are ids and vectors."""
    width = Counter(len(v) for _, v in rows if v).most_common(1)[0][0]
    sound = [v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else np.zeros(width) for (_, v), ok in zip(rows, sound, strict=True)]
    linked = np.array(unit) @ np.array(unit).T >= least
    np.fill_diagonal(linked, False)
    group = list(range(len(rows)))
    for a, b in zip(*np.nonzero(linked), strict=True):
        old, new = group[b], group[a]
        group = [new if g == old else g for g in group]
    out: Counter = Counter()
    for k, (name, _) in enumerate(rows):
        ids = [n for (n, _), g in zip(rows, group, strict=True) if g == group[k] and n is not None]
        smallest = min(ids) if ids else None
        out[name, int(linked[k].sum()), smallest, name is not None and name == smallest] += 1
    return out


def test_trie_matches_listing_all_beginnings(spark, scratch, monkeypatch):
    rng, talks = random.Random(8), {}
    for k in range(400):  # made-up chats over few different turns, a third of them alike
        talks[k * 13 % 997] = [("user", "hi  there")] * 3 if k % 3 == 0 else [(rng.choice(("user", "bot")), rng.choice(("a b", "", "c"))) for _ in range(rng.choice((0, 1, 2, 6)))]
    talks[5000] = [("user", f"turn {k}") for k in range(300)]
    rows = [(c, None if k == 0 else k, None if r == "bot" and k == 1 else r, t or None, "x") for c, talk in talks.items() for k, (r, t) in enumerate(talk)]
    talks = {c: [("" if r == "bot" and k == 1 else r, t) for k, (r, t) in enumerate(talk)] for c, talk in talks.items()}
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*talks, *talks, None]], "conv_id long")

    members, ends = defaultdict(list), defaultdict(list)
    for c, talk in talks.items():
        for k in range(len(talk) + 1):
            members[tuple(talk[:k])].append(c)
        ends[tuple(talk)].append(c)
    below, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for k in range(len(p) + 1):
            leaves[p[:k]] += not below[p]
            saved[p[:k]] += (len(m) - 1) * len(WORD.findall(p[-1][1])) if p else 0
    want = {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), below[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    for size in (1 << 20, 800):  # one shard, and about twenty, some of which part between equal conversations
        monkeypatch.setattr(prefix_trie, "SHARD_BYTES", size)
        got = prefix_trie.with_end_digests(prefix_trie.prefix_trie(turns, type(scratch)(spark), ids)).collect()
        assert len(got) == len(want)
        assert {(r["conv_id"], r["depth"]): tuple(r[c] for c in columns) for r in got} == want


def test_trie_of_nothing(spark, scratch):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    trie = prefix_trie.prefix_trie(turns, scratch)
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
