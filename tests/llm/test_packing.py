"""Packing keeps every token, fills sequences without gaps and wastes little; shards are even."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.packing import best_fit, pack_documents
from ledgerloom.llm.sharding import shard_documents


def test_packed_tokens_are_the_tokenizers(spark, scratch, prose, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    texts = [*prose[:80], None, "", " \n  x", "a<|endoftext|> b", "don't stop 　 now\t1 2", "word " * 3000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(3)
    rows = pack_documents(docs, scratch, path).collect()
    plain, pieces, sequences = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        parts = [pieces[k][p] for p in range(len(pieces[k]))]
        assert [i for p in parts for i in p["ids"]] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:n]) for n in range(len(parts))]
        assert all(p["length"] == 2048 for p in parts[1:])
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 2048 + 1


def test_best_fit_prefers_the_smallest_gap():
    runs = best_fit({6: 1, 5: 1, 4: 1, 3: 1}, capacity=10)
    assert {(r[0], r[3], r[4]) for r in runs} == {(6, 0, 0), (5, 1, 0), (4, 0, 6), (3, 1, 5)}


def test_shards_are_even_and_numbered(spark, scratch):
    rows = [(k, "x" * (k % 90), k % 4) for k in range(4000)] + [(None, None, None)] * 3 + [(9, "same", 1)] * 500
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    out = shard_documents(docs, scratch, {"length": F.octet_length("text"), "kind": F.col("shard")}, shards=7)
    found = out.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")).collect()
    total = sum(r["size"] for r in found)
    assert len(found) == 7 and sum(r["n"] for r in found) == len(rows)
    assert all(abs(r["size"] * 7 / total - 1) < 0.05 and r["last"] + 1 == r["n"] == r["slots"] for r in found)
    assert shard_documents(docs.limit(0), type(scratch)(spark), {"kind": F.col("shard")}, shards=3).count() == 0


def test_equal_texts_share_a_shard(spark, scratch):
    rows = [(k, f"{k} " + "x" * (k % 700)) for k in range(12_000)]
    copies = {f"copy {n} " + "y" * (40 * n): n for n in range(1, 60)}  # groups of up to a tenth of a shard
    rows += [(10**6 + k, text) for text, n in copies.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = shard_documents(docs, scratch, {"length": F.octet_length("text"), "words": F.size(F.split("text", " "))}, shards=24)
    shard = sum(len(t) + 8 for _, t in rows) / 24
    groups = out.groupBy("text_crc32").agg(F.sum("size").alias("size"), F.count_distinct("shard").alias("shards")).collect()
    assert all(g["shards"] == 1 for g in groups if g["size"] < 0.1 * shard)
    assert all(abs(r["size"] / shard - 1) < 0.1 for r in out.groupBy("shard").agg(F.sum("size").alias("size")).collect())
