"""Operators against direct computations on rows the tests build."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.rows import dense_sequence, replicate, sampled_range
from ledgerloom.plans import intake
from ledgerloom.sources.readers import Sources


def test_dense_sequence_equals_global_row_number(spark):
    # Made-up names: one prefix holds most rows, plus Unicode, blanks and NULL ids.
    rows = [(f"Current Account H{i:05d}", i if i % 7 else None) for i in range(3000)]
    rows += [(f"Zed {i}", i) for i in range(50)] + [("Ärger", 1), (" lead", 2), ("Current Account H00001", None)]
    df = spark.createDataFrame(rows, "account_name string, original_account_id long")
    order = [F.col("account_name").asc(), F.col("original_account_id").asc_nulls_last()]
    got = dense_sequence(df, order, df.select("account_name"), "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_ranges_are_even_where_names_begin_alike(spark):
    # Made-up names: nine in ten share their first 25 letters.
    name = F.when(F.col("id") % 10 == 0, F.xxhash64("id").cast("string")).otherwise(F.concat(F.lit("Current Account Household"), F.crc32(F.col("id").cast("string").cast("binary"))))
    rows = spark.range(200_000).select(name.alias("name"), "id")
    sizes = [r["count"] for r in rows.groupBy(sampled_range(rows)).count().collect()]
    assert len(sizes) > 60 and max(sizes) < 2 * 200_000 / len(sizes)


def test_replicate_emits_each_row_its_count(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 1), ("c", 0), ("d", None)], "k string, n long")
    counts = {r.k: r.c for r in replicate(df, F.col("n")).groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {"a": 10000, "b": 1}


def test_quarantine_handles_a_heavily_repeated_row(spark, sf001):
    s = Sources.read(spark, sf001)
    legs = s.ledger_entries
    # Made-up copies: one leg entered 5,000 more times.
    hot = legs.limit(1).withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_k")
    splits = {x.source: x for x in intake.quarantine_splits(s.replace(ledger_entries=legs.unionByName(hot)))}
    legs_split = splits["ledger_entries"]
    total = legs.count() + 5000
    assert legs_split.clean.count() + legs_split.rejected.count() == total
    assert legs_split.clean.exceptAll(legs_split.clean.distinct()).count() == 0
