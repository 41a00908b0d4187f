"""Declared schemas of the nine raw sources."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)

_L, _S, _B, _D = T.LongType(), T.StringType(), T.BooleanType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "account_types": _schema(("account_type_id", _L), ("account_type_name", _S)),
    "entry_types": _schema(("entry_type_id", _L), ("entry_type_name", _S)),
    "accounts": _schema(
        ("account_id", _L),
        ("account_name", _S),
        ("account_type_id", _L),
        ("father_account_id", _L),
        ("is_physical", _B),
        ("is_archived", _B),
    ),
    "transactions": _schema(("transaction_id", _L), ("transaction_date", _D), ("transaction_description", _S)),
    "ledger_entries": _schema(("transaction_id", _L), ("account_id", _L), ("entry_type_id", _L), ("amount", MONEY)),
    "asset_products": _schema(
        ("product_name", _S),
        ("underlying_product_name", _S),
        ("account_type_name", _S),
        ("father_account_name", _S),
        ("father_account_type_name", _S),
        ("product_family", _S),
        ("product_category", _S),
        ("investment_fund_type", _S),
        ("product_currency", _S),
        ("company_name", _S),
        ("company_type", _S),
        ("company_webpage", _S),
        ("company_country", _S),
        ("pension_plan", _B),
        ("fixed_yield", _B),
    ),
    "asset_valuations": _schema(("product_name", _S), ("date", _D), ("value", MONEY)),
    "exchange_rates": _schema(
        ("date", _D),
        ("base_currency", _S),
        ("quote_currency", _S),
        ("exchange_rate", RATE),
        ("source", _S),
        ("creation_date", T.TimestampType()),
    ),
    "mm_presentation_ranges": _schema(("min_val", MONEY), ("max_val", MONEY), ("value", _S)),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
