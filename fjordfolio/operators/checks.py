"""Data tests over the sources and the portfolio fact.

Each check returns the violating rows, so an empty result passes.
``data_test_results`` runs all sixteen assertions as one Spark job: every
check is reduced to a one-row count and the counts are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordfolio.sources.schemas import REQUIRED

BALANCE_MISMATCH = "Sum mismatch between balance views"


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (a not-null test)."""
    return df.where(F.col(column).isNull())


def repeated_combinations(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(columns..., n)`` for each combination held by more than one row; NULLs group."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL outcome passes, as in SQL tests."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def rate_null_check(fx: DataFrame) -> DataFrame:
    """One row per stored rate row and per column among date, usdnok, nokkrw that is NULL."""
    entries = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).isNull().alias("null"))
                        for c in ("date", "usdnok", "nokkrw")))
    return (fx.select("date", "usdnok", "nokkrw",
                      F.explode(F.filter(entries, lambda e: e["null"])).alias("e"))
            .select(F.col("e.column").alias("column"), "date", "usdnok", "nokkrw"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, n)`` for each non-NULL value occurring more than once."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def unique_value_check(fx: DataFrame, strategies: DataFrame) -> DataFrame:
    """Repeated rate dates and strategy names, the value as text."""
    dates = repeated_values(fx, "date").select(
        F.lit("fx_rates").alias("table"), F.lit("date").alias("column"),
        F.date_format("value", "yyyy-MM-dd").alias("value"), "n")
    names = repeated_values(strategies, "name").select(
        F.lit("strategies").alias("table"), F.lit("name").alias("column"),
        F.col("value").cast("string").alias("value"), "n")
    return dates.unionByName(names)


def instrument_name_repeats(instruments: DataFrame) -> DataFrame:
    """Instrument names listed more than once, with how many distinct prices they carry."""
    return (instruments.where(F.col("asset_name").isNotNull()).groupBy("asset_name")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("price").alias("n_prices"))
            .where(F.col("n") > 1))


def ledger_key_repeats(ledger: DataFrame) -> DataFrame:
    """Trade keys (date, name, price, units) held by more than one stored row."""
    return repeated_combinations(ledger, ["date", "asset_name", "price", "amounts"])


def missing_values(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``column`` that equal no parent ``field`` (exact text), each with its number of rows.

    The child is counted per value first, so however often a value is used, the
    parent list meets it once.
    """
    keys = parent.select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    used = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    return used.join(keys, F.col("value") == F.col("_parent"), "left_anti")


def missing_parent(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent ``field`` (exact text).

    The missing values are found first; Spark broadcasts them while they are few.
    """
    missing = missing_values(child, column, parent, field).select(F.col("value").alias("_missing"))
    return child.join(missing, F.col(column) == F.col("_missing"), "left_semi")


def ledger_orphan_references(ledger: DataFrame, instruments: DataFrame,
                             strategies: DataFrame) -> DataFrame:
    """Stored trades naming an instrument, ticker or strategy the lists lack."""
    checks = [("asset_name", instruments, "asset_name"), ("asset_id", instruments, "asset_id"),
              ("strategy_name", strategies, "name")]
    parts = [missing_parent(ledger, col, parent, field)
             .select(F.lit(col).alias("column"), F.col(col).alias("value"),
                     "date", "price", "amounts")
             for col, parent, field in checks]
    return reduce(DataFrame.unionByName, parts)


def negative_status_check(fact: DataFrame) -> DataFrame:
    """Fact rows with negative units or negative value, one row per broken rule."""
    cols = ["asset_name", "asset_id", "strategy_name", "strategy_details",
            "purchase_amounts", "purchase_sum", "balance"]
    units = failing_rows(fact, F.col("purchase_amounts") >= 0).select(
        F.lit("purchase_amounts").alias("rule"), *cols)
    value = failing_rows(fact, F.col("balance") >= 0).select(F.lit("balance").alias("rule"), *cols)
    return units.unionByName(value)


def required_column_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """REQUIRED columns holding NULLs: one scan per table, counted in one aggregate."""
    parts = []
    for table, columns in REQUIRED.items():
        if table not in tables:
            continue
        counts = tables[table].agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        parts.append(counts.select(F.explode(F.array(*(
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                     F.col(c).alias("null_count")) for c in columns))).alias("e"))
            .select("e.*"))
    return reduce(DataFrame.unionByName, parts).where(F.col("null_count") > 0)


def _count(name: str, failing: DataFrame) -> DataFrame:
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("test"), F.col("failures").cast("bigint").alias("failures"))


def _count_missing(name: str, child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    rows = F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("failures")
    return missing_values(child, column, parent, field).agg(rows).select(F.lit(name).alias("test"), "failures")


def data_test_results(ledger: DataFrame, fx: DataFrame, instruments: DataFrame,
                      strategies: DataFrame, fact: DataFrame,
                      balance_check: DataFrame) -> DataFrame:
    """The sixteen data assertions: ``(test, failures, passed)``.

    Staged rates are the stored rates projected, so their tests count the same
    rows; Spark reuses the scans.
    """
    nulls = {c: null_rows(fx, c) for c in ("date", "usdnok", "nokkrw")}
    counts = [
        _count("fx_date_not_null", nulls["date"]),
        _count("fx_usdnok_not_null", nulls["usdnok"]),
        _count("fx_nokkrw_not_null", nulls["nokkrw"]),
        _count("staged_fx_date_not_null", nulls["date"]),
        _count("staged_fx_usdnok_not_null", nulls["usdnok"]),
        _count("staged_fx_nokkrw_not_null", nulls["nokkrw"]),
        _count("fx_date_unique", repeated_values(fx, "date")),
        _count("staged_fx_date_unique", repeated_values(fx, "date")),
        _count("strategy_name_unique", repeated_values(strategies, "name")),
        _count_missing("ledger_asset_name_exists", ledger, "asset_name", instruments, "asset_name"),
        _count_missing("ledger_asset_id_exists", ledger, "asset_id", instruments, "asset_id"),
        _count_missing("ledger_strategy_exists", ledger, "strategy_name", strategies, "name"),
        _count("ledger_key_unique", ledger_key_repeats(ledger)),
        _count("fact_units_non_negative", failing_rows(fact, F.col("purchase_amounts") >= 0)),
        _count("fact_balance_non_negative", failing_rows(fact, F.col("balance") >= 0)),
        _count("balance_views_agree", balance_check),
    ]
    return (reduce(DataFrame.unionByName, counts)
            .withColumn("passed", F.col("failures") == 0))
