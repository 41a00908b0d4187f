"""Sources kept as spreadsheets and exported as CSV.

A sheet export is a UTF-8 CSV file with a header row: empty fields are NULL,
dates are ``YYYY-MM-DD``, decimals are plain and booleans ``true``/``false``.
Quoted empty fields are empty strings.  Text keeps its case, blanks and
Unicode; a row that does not parse under the declared schema fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.readers import conform
from ledgerloom.sources.schemas import SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def read_sheet_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a sheet export of source ``name`` with its declared schema."""
    df = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "false").schema(
        SCHEMAS[name]
    ).csv(path)
    return conform(df, name)


def bag_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` paired one-to-one with equal rows of ``b`` (NULLs equal),
    as a single count: the size of the bags' intersection."""
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in cols]
    return ca.join(cb, cond).agg(F.coalesce(F.sum(F.least("_na", "_nb")), F.lit(0)).cast("bigint").alias("rows_matching"))
