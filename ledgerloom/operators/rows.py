"""Row-selection and numbering operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (top-1 per group).

    Planned as a partial ``WindowGroupLimit`` before the shuffle, so a hot key
    sends one candidate row per map task instead of all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


RANGES, SAMPLES = 64, 16  # ranges that are numbered in parallel, and rows sampled for each


def sampled_range(keys: DataFrame) -> Column:
    """Which of ``RANGES`` ranges a row falls in that has the columns of ``keys``.

    Ranges follow the columns' order, ascending and nulls first, and hold about as many
    ``keys`` each: their borders come from a sample of these, drawn now.
    """
    sample = keys.orderBy(F.xxhash64(*keys.columns)).limit(RANGES * SAMPLES).orderBy(*keys.columns).collect()
    borders = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, keys.schema, strict=True)]) for row in sample[SAMPLES - 1 :: SAMPLES]]
    key = F.struct(*keys.columns)
    # A sum, not a lambda over an array of the borders: Spark takes a lambda's variable for the
    # column of the same internal number, which a new session's first tables have.
    return reduce(Column.__add__, [(border < key).cast("int") for border in borders], F.lit(0))


def dense_sequence(df: DataFrame, order: Sequence[Column], keys: DataFrame, out: str) -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition sort.

    Rows are numbered inside ranges, in parallel, and offset by the row counts of all
    earlier ranges, one row per range.  ``keys`` has the columns that ``order`` begins
    with, nulls first, spread as in ``df``; it may be a cheaper table than that.  However
    many rows share the beginning of a name, no range holds much more than its share.
    """
    ranged = df.withColumn("_range", sampled_range(keys))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_local", within).join(F.broadcast(offsets), "_range")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out))


TASK_ROWS = 1 << 19


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys``, one partition for each ``TASK_ROWS`` of ``rows`` rows or so.

    Left alone, Spark sizes partitions by their compressed bytes.  A ledger row has only a
    few of these but takes hundreds once it is sorted and grouped, so a task's memory would
    grow with the ledger.  Tables that are joined on ``keys`` need the same ``rows``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(rows // TASK_ROWS + 1, min(cores, 8 * rows // TASK_ROWS)), *keys)


def replicate(df: DataFrame, copies: Column, chunk: int = 4096) -> DataFrame:
    """Emit each row ``copies`` times.

    A row wanting many copies first becomes one row per chunk of at most
    ``chunk`` copies; those rows are spread over the partitions before the
    second expansion, so one heavily repeated row never builds a large array
    or a large output in a single task.
    """
    n = F.coalesce(copies, F.lit(0)).cast("bigint")
    chunks = df.withColumn("_n", n).where(F.col("_n") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint")))
    )
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * chunk)
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns[:1]])
    return spread.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop("_n", "_chunk", "_k")


def nearest_rank(df: DataFrame, column: str, percent: int) -> int | None:
    """The value of an integer column at a percentile, by nearest rank (None without values).

    Counts per range of values narrow the search, so no task sorts them all.
    """
    value = F.col(column)
    n, lo, hi = df.agg(F.count(value), F.min(value), F.max(value)).first()
    rank = max(1, -(-percent * n // 100))
    while n and lo < hi:
        width = (hi - lo) // 1024 + 1
        place = F.floor((value - lo) / width).cast("bigint") if width > 1 else value - lo
        for at, count in sorted(map(tuple, df.where(value.between(lo, hi)).groupBy(place).count().collect())):
            if rank <= count:
                lo, hi = lo + at * width, min(hi, lo + (at + 1) * width - 1)
                break
            rank -= count
    return lo
