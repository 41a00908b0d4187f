"""The daily build: row counts, layers, idempotent reruns, and the quality suite."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.config import BuildConfig
from ledgerloom.operators.quality import Check, run_checks
from ledgerloom.plans import build
from ledgerloom.plans.models import PUBLISHED
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.warehouse import Warehouse

RUN = BuildConfig(run_ts=dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc), target="local")


def test_readers_keep_their_version(spark, tmp_path):
    wh = Warehouse.of(spark, str(tmp_path))
    first = wh.write_table("layer", "t", spark.range(3))
    wh.write_table("layer", "t", spark.range(5))
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('stopped midway'), id) as id")
    with pytest.raises(Exception, match="stopped midway"):
        wh.write_table("layer", "t", broken)
    assert first.count() == 3
    assert Warehouse.of(spark.newSession(), str(tmp_path)).table("layer.t").count() == 5
    assert not wh.exists("layer", "other")


def test_published_models_come_from_one_build(spark, sf001, odd, tmp_path):
    wh = Warehouse.of(spark, str(tmp_path))
    first = jobs.models(spark, odd, RUN)
    build.build_all(first, wh)
    names = [f"dev_{layer}.{name}" for name, (layer, _) in PUBLISHED.items()]
    counts = {n: wh.table(n).count() for n in names}
    wh.write_table("dev_tier3_domain", "flow_fact", spark.range(3))  # a table of its own, as a single query stores it

    stopped = jobs.models(spark, sf001, RUN)
    stopped.override("cashflows", spark.range(9).selectExpr("if(id = 8, raise_error('stopped midway'), id) as id"))
    with pytest.raises(Exception, match="stopped midway"):
        build.build_all(stopped, wh)
    other = Warehouse.of(spark.newSession(), str(tmp_path))
    assert {n: other.table(n).count() for n in names} == counts
    assert {r.name: r.row_count for r in build.catalog(other, first).collect()} == counts
    assert all(r.column_names for r in build.catalog(other, first).collect())


def test_later_models_read_stored_rows(spark, sf001, tmp_path):
    models = jobs.models(spark, sf001, RUN)
    build.build_all(models, Warehouse.of(spark, str(tmp_path)))
    assert all(str(tmp_path) in file for name in PUBLISHED for file in models[name].inputFiles())


def test_old_builds_go_and_newer_ones_stay(spark, tmp_path):
    def folders(name):
        return {p.name for p in (tmp_path / "layer" / name).iterdir()}

    def publish(wh, n):
        wh.publish({f"layer.{name}": wh.store("layer", name, spark.range(n)) for name in ("a", "b")})

    earlier, wh = Warehouse.of(spark, str(tmp_path)), Warehouse.of(spark, str(tmp_path))
    assert wh.drop_superseded() == [] and wh.published() == {}
    publish(earlier, 1)
    publish(wh, 2)
    reader = wh.table("layer.a")
    publish(wh, 3)
    wh.store("layer", "a", spark.range(9))  # left by a build that never ended
    assert len(wh.superseded()) == 3  # that one, and both tables of the first build
    assert len(wh.drop_superseded()) == 1 and len(folders("a")) == 3  # the first build isn't this object's to delete
    assert (reader.count(), wh.table("layer.a").count()) == (2, 3)
    publish(wh, 4)
    wh.drop_superseded()
    assert len(folders("a")) == 3 and wh.table("layer.b").count() == 4
    assert {wh.spark.read.parquet(f).count() for back in (0, 1) for f in wh.published(back).values()} == {3, 4}


def test_builds_are_compared_row_by_row(spark):
    kinds = "name string, amount int, account_id long"
    before = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("b", None, 3), ("c", 3, 4)], kinds)
    after = spark.createDataFrame([("a", 1, 9), ("b", None, 8), ("C", 3, 7), ("c", 4, 6), ("c", 4, 5)], kinds)
    assert [tuple(r) for r in build.compare_builds({"m": before}, {"m": after}).collect()] == [("m", 4, 5, 3, 2)]
    assert [tuple(r) for r in build.compare_builds({"m": before.limit(0)}, {"m": after.limit(0)}).collect()] == [("m", 0, 0, 0, 0)]


def test_daily_charts_change_the_models_of_accounts(spark, odd):
    rows = {r.model: r for r in jobs.build_comparison(spark, odd, RUN).collect()}
    assert set(rows) == set(PUBLISHED)
    assert all(r.previous_rows + r.rows_added - r.rows_removed == r.current_rows for r in rows.values())
    assert rows["account_dimension"].rows_added > 0 and rows["gbp_ecb_exchange_rates"].rows_added == 0


def test_accounts_may_be_the_first_table_that_a_session_reads(spark, tmp_path):
    # Made-up chart: a root account and 40 below it.
    accounts = "account_id long, account_name string, account_type_id long, father_account_id long, is_physical boolean, is_archived boolean"
    spark.createDataFrame([(i, f"Account {i:02d}", 1, 1 if i > 1 else None, True, False) for i in range(1, 42)], accounts).write.parquet(f"{tmp_path}/accounts")
    spark.createDataFrame([(1, "Asset")], "account_type_id long, account_type_name string").write.parquet(f"{tmp_path}/types")
    spark.createDataFrame([], SCHEMAS["asset_products"]).write.parquet(f"{tmp_path}/products")
    program = """
import datetime, sys
from ledgerloom.plans.ledger import account_dimension
from ledgerloom.session import get_session
spark = get_session("local[2]")
tables = [spark.read.parquet(f"{sys.argv[1]}/{name}") for name in ("accounts", "types", "products")]
print(*[r.account_name for r in account_dimension(*tables, datetime.datetime(2026, 1, 2)).orderBy("account_id").collect()], sep=",")
"""
    ran = subprocess.run([sys.executable, "-c", program, str(tmp_path)], capture_output=True, text=True, timeout=600, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert ran.stdout.strip() == ",".join(f"Account {i:02d}" for i in range(2, 42)), ran.stderr[-2000:]


def test_quality_suite_lists_every_declared_test(spark, sf001):
    rows = jobs.quality_suite(spark, sf001, RUN).collect()
    assert len(rows) == 106
    assert len({(r.model, r.test, r.columns) for r in rows}) == 106
    assert all(r.failures >= 0 for r in rows)


def test_checks_count_planted_faults(spark):
    # Made-up rows with one planted fault of each kind.
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, -1), ("b", None, 0), (None, 2, 3), (None, 2, 3), ("c", 3, None)],
        "k string, m int, v int",
    )
    checks = [
        Check("not_null", ("k",)),
        Check("not_null", ("v",)),
        Check("unique", ("k",)),
        Check("unique_combination", ("k", "m")),
        Check("positive", ("v",)),
        Check("non_negative", ("v",)),
    ]
    got = {(r.test, r.columns): r.failures for r in run_checks("t", df, checks).collect()}
    assert got == {
        ("not_null", "k"): 2,
        ("not_null", "v"): 1,
        ("unique", "k"): 2,
        ("unique_combination", "k,m"): 4,
        ("positive", "v"): 2,
        ("non_negative", "v"): 1,
    }
    clean = df.where(F.col("k") == "c").drop("v").withColumn("v", F.lit(1))
    assert all(r.failures == 0 for r in run_checks("t", clean, checks).collect())


def test_revenue_debit_sign_is_a_build_option(spark):
    from ledgerloom.functions.ledger import signed_amount

    # Made-up legs: a salary credit, its reversal by a debit, a purchase and a card credit.
    df = spark.createDataFrame(
        [(100.0, "Credit", "Revenue"), (30.0, "Debit", "Revenue"), (20.0, "Debit", "Expense"), (20.0, "CREDIT", "Asset")],
        "amount double, entry string, type string",
    )
    published = [r[0] for r in df.select(signed_amount(F.col("amount"), F.col("entry"), F.col("type"))).collect()]
    double_entry = [
        r[0] for r in df.select(signed_amount(F.col("amount"), F.col("entry"), F.col("type"), True)).collect()
    ]
    assert published == [100.0, 30.0, 20.0, -20.0]
    assert double_entry == [100.0, -30.0, 20.0, -20.0]
