"""Reading the raw sources with their declared schemas.

Each source is one Parquet dataset (a file or a folder of files) named after
the source inside a source folder.  Columns are selected by name and checked
against the declared type, so a renamed or retyped column fails the read
instead of silently producing NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.schemas import SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or holds one of another type."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of source ``name``.

    Integer widths widen to ``bigint`` and a zone-aware timestamp reads as a
    timestamp; any other mismatch raises :class:`SourceSchemaError`.
    """
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in actual:
            raise SourceSchemaError(f"{name}: missing declared column {field.name!r}")
        got, want = actual[field.name], field.dataType
        if got == want:
            cols.append(F.col(field.name))
        elif _widens(got, want):
            cols.append(F.col(field.name).cast(want).alias(field.name))
        else:
            raise SourceSchemaError(f"{name}.{field.name}: declared {want.simpleString()}, found {got.simpleString()}")
    return df.select(*cols)


def _widens(got: T.DataType, want: T.DataType) -> bool:
    if isinstance(want, T.LongType):
        return isinstance(got, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(want, T.TimestampType):
        return isinstance(got, T.TimestampNTZType)
    if isinstance(want, T.DecimalType) and isinstance(got, T.DecimalType):
        return got.scale == want.scale and got.precision <= want.precision
    return False


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(source_path(source_dir, name)), name)


@dataclass(frozen=True)
class Sources:
    """The nine raw sources of one build."""

    account_types: DataFrame
    entry_types: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    ledger_entries: DataFrame
    asset_products: DataFrame
    asset_valuations: DataFrame
    exchange_rates: DataFrame
    mm_presentation_ranges: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Sources:
        return cls(**{name: read_source(spark, source_dir, name) for name in SCHEMAS})

    def replace(self, **frames: DataFrame) -> Sources:
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(frames)
        return Sources(**values)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in SCHEMAS]
