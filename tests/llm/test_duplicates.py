"""Near-duplicate groups, repeated byte spans and repeated lines against plain versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.repeated_lines import remove_repeated_lines
from ledgerloom.llm.repeated_spans import remove_repeated_spans

SCHEMA = "doc_id long, text string, id string, band int"  # the last two clash with names used inside


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else ({tuple(words)} if words else set())


def test_near_duplicate_groups_match_all_pairs(spark, scratch):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((5, 60, 200)))]
        for _ in range(rng.choice((1, 4, 12))):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 4))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k, t, "a", k) for k, t in enumerate(texts)], SCHEMA).repartition(4)
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, scratch).collect()}
    assert got == {k: (len(s), root(k), root(k) == k) for k, s in enumerate(sets)}


def test_near_duplicates_of_odd_tables(spark, scratch):
    rows = [(None, "a b c d e f", "", 1), (7, "a b c d e f", "", 1), (7, "a b c d e f", "", 1), (None, None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"], r["kept"]) for r in got))) == sorted(map(str, [(None, 7, False), (7, 7, True), (7, 7, True), (None, None, False)]))


def test_no_documents(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none, scratch).count() == 0
    assert remove_repeated_lines(none, type(scratch)(spark)).count() == 0
    assert remove_repeated_spans(none, type(scratch)(spark)).count() == 0


def test_repeated_spans_match_counting_every_string(spark, scratch):
    rng, length = random.Random(5), 30
    base = ["".join(rng.choice("ab cé") for _ in range(60)) for _ in range(12)]
    texts: list[str | None] = [None, "", "a", "a" * 50, "ab" * 40]
    texts += ["".join(rng.choice(base)[rng.randint(0, 5) : rng.randint(20, 60)] for _ in range(rng.randint(1, 6))) for _ in range(150)]
    texts += texts[20:30]
    seen: Counter[bytes] = Counter()
    data = [(t or "").encode() for t in texts]
    for x in data:
        seen.update(x[k : k + length] for k in range(len(x) - length + 1))
    want = []
    for x in data:
        gone = set()
        for k in range(len(x) - length + 1):
            if seen[x[k : k + length]] > 1:
                gone.update(range(k, k + length))
        want.append((bytes(c for k, c in enumerate(x) if k not in gone), sum(k - 1 not in gone for k in gone)))
    docs = spark.createDataFrame([(k, t, "a", k) for k, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in remove_repeated_spans(docs, scratch, length=length).collect()}
    assert got == dict(enumerate(want))


def test_stored_tables_leave_no_shuffle_files(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffled(), spark.conf.get(setting)
    stored = scratch.write(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.monotonic() + 10  # Spark deletes them in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 7 and spark.conf.get(setting) == was


def test_repeated_lines_go_but_for_the_first(spark, scratch):
    shared = "\n".join(f"common line {k}" for k in range(40))
    rows = [(1, shared, "a", 1), (2, f"x\n{shared}\nown end", "b", 2), (3, None, "c", 3), (4, "", None, None), (5, "single", "e", 5), (6, "single", "f", 6)]
    out = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), scratch, count_col="gone").collect()}
    assert out[1]["text"] == shared and out[1]["gone"] == 0
    assert out[2]["gone"] > 0 and out[2]["text"].startswith("x\n") and out[2]["text"].endswith("own end")
    assert len(out[2]["text"].split("\n")) < 20
    assert [(out[k]["text"], out[k]["id"], out[k]["band"]) for k in (3, 4, 5, 6)] == [(None, "c", 3), ("", None, None), ("single", "e", 5), ("single", "f", 6)]


def test_short_blocks_of_lines_go_whole(spark, scratch):
    rows, want = [], {}
    for k in range(140):
        block = [f"shared {k} line {j}" for j in range(2 + k % 7)]
        own = [f"own {k} line {j}" for j in range(6)]
        rows += [(k, "\n".join([f"first {k}", *block, "", f"end {k}"]), "a", k), (1000 + k, "\n".join([*own[: k % 6], *block, *own[k % 6 :]]), "a", k)]
        want |= {k: (rows[-2][1], 0), 1000 + k: ("\n".join(own), 1)}
    for k, (text, left, n) in enumerate([("a\na\na", "a\na\na", 0), ("b\nc\nb\nc\nb\n", "b\nc\n", 1), ("d\n\n\ne", "d\n\n\ne", 0), ("f\n\n\ng", "f\n\n\ng", 0), ("d\n\n\ng", "d\n\n\ng", 0)]):
        rows.append((2000 + k, text, "a", k))
        want[2000 + k] = (left, n)
    out = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4), scratch, count_col="gone")
    assert {r["doc_id"]: (r["text"], r["gone"]) for r in out.collect()} == want


def test_lines_left_come_from_the_text_in_order(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = {r["doc_id"]: r["text"].split("\n") for r in docs.collect()}
    lines: dict[str, int] = defaultdict(int)
    for r in remove_repeated_lines(docs, scratch).collect():
        rest = iter(before[r["doc_id"]])
        assert r["text"] == "" or all(line in rest for line in r["text"].split("\n"))
        for line in r["text"].split("\n"):
            lines[line] += 1
    assert {x for t in before.values() for x in t} - {""} <= set(lines)
