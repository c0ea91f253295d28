"""Declared schemas of the warehouse tables.

Parquet readers force every field nullable, so the REQUIRED columns are listed
separately and checked by ``operators.checks.required_column_nulls``.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


LEDGER_CELLS = ("date", "asset_name", "asset_id", "price", "currency", "amounts",
                "strategy_name", "strategy_details", "version")

LEDGER = _schema(
    ("date", DateType), ("asset_name", StringType), ("asset_id", StringType),
    ("price", DoubleType), ("currency", StringType), ("amounts", LongType),
    ("strategy_name", StringType), ("strategy_details", StringType), ("version", LongType),
)

INSTRUMENTS = _schema(
    ("asset_name", StringType), ("asset_id", StringType), ("main_group", StringType),
    ("sub_group", StringType), ("sector", StringType), ("region", StringType),
    ("sub_region", StringType), ("price", DoubleType), ("currency", StringType),
    ("updated_at", DateType),
)

STRATEGIES = _schema(("name", StringType))

FX_RATES = _schema(("date", DateType), ("usdnok", DoubleType), ("nokkrw", DoubleType))

# A sheet export arrives as text: every one of the nine ledger cells is a string.
LEDGER_EXPORT = _schema(
    ("export_id", LongType), ("exported_at", TimestampType), ("row_no", LongType),
    *((cell, StringType) for cell in LEDGER_CELLS),
)

RATE_FEED = _schema(("doc_id", LongType), ("fetched_at", TimestampType),
                    ("kind", StringType), ("xml", StringType))

DAILY_CLOSES = _schema(("symbol", StringType), ("date", DateType), ("close", DoubleType))

DIVIDENDS = _schema(("dividend_id", LongType), ("date", DateType), ("asset_name", StringType),
                    ("asset_id", StringType), ("amount", DoubleType), ("currency", StringType),
                    ("strategy_name", StringType))

SCHEMAS = {
    "ledger": LEDGER,
    "instruments": INSTRUMENTS,
    "strategies": STRATEGIES,
    "fx_rates": FX_RATES,
    "ledger_export": LEDGER_EXPORT,
    "rate_feed": RATE_FEED,
    "daily_closes": DAILY_CLOSES,
    "dividends": DIVIDENDS,
}

# Columns that the source declares REQUIRED, per table.
REQUIRED = {
    "ledger": ("date", "price", "currency", "amounts", "strategy_name"),
    "instruments": ("main_group", "price", "currency", "updated_at"),
    "fx_rates": ("date", "usdnok", "nokkrw"),
}
