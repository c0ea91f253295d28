"""Market closes: exact-day and as-of lookups, corrections and price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.functions import is_lump


def close_requests(ledger: DataFrame) -> DataFrame:
    """Distinct ``(symbol, date)`` pairs of traded tickers; bounded by tickers x days."""
    return (ledger.where(F.col("asset_id").isNotNull())
            .select(F.col("asset_id").alias("symbol"), "date").distinct())


def closing_price_lookup(ledger: DataFrame, closes: DataFrame) -> DataFrame:
    """Close on exactly each trade day; a miss gives ``found = false`` and no fallback."""
    req = close_requests(ledger)
    hits = closes.select("symbol", "date", "close", F.lit(True).alias("found"))
    return (req.join(hits, ["symbol", "date"], "left")
            .select("symbol", "date", "close", F.coalesce("found", F.lit(False)).alias("found")))


def closing_price_asof(ledger: DataFrame, closes: DataFrame) -> DataFrame:
    """Most recent close on or before each trade day, per traded ticker.

    As-of without a range join: request days and close days of a symbol are
    merged into one list of distinct days (pre-aggregated, so a symbol
    contributes at most one row per calendar day however many trades or
    corrections it has); a running max over that list gives each request its
    close day, and an equi-join on (symbol, close day) brings every close row
    of that day.
    """
    req = close_requests(ledger).withColumn("is_close", F.lit(False))
    have = (closes.where(F.col("close").isNotNull()).select("symbol", "date").distinct()
            .withColumn("is_close", F.lit(True)))
    days = (req.unionByName(have).groupBy("symbol", "date")
            .agg(F.max("is_close").alias("is_close"),
                 F.min(F.col("is_close").cast("int")).alias("_req")))
    w = (Window.partitionBy("symbol").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asof = (days.select("symbol", "date", "_req",
                        F.max(F.when(F.col("is_close"), F.col("date"))).over(w).alias("close_date"))
            .where(F.col("_req") == 0))
    # A day that is both a request and a close day keeps _req = 0 via min().
    vals = closes.where(F.col("close").isNotNull()).select(
        F.col("symbol").alias("_sym"), F.col("date").alias("_day"), "close")
    return (asof.join(vals, (F.col("symbol") == F.col("_sym")) & (F.col("close_date") == F.col("_day")),
                      "left")
            .select("symbol", "date", "close_date", "close"))


def daily_close_corrections(closes: DataFrame) -> DataFrame:
    """Symbol-days with more than one close row, with the spread of their values."""
    return (closes.groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("close").alias("n_distinct"),
                 F.min("close").alias("min_close"), F.max("close").alias("max_close"))
            .where(F.col("n") > 1))


def instrument_price_vs_close(instruments: DataFrame, closes: DataFrame) -> DataFrame:
    """Each instrument's stored price against the close on its price date."""
    c = closes.where(F.col("close").isNotNull()).select(
        F.col("symbol").alias("_sym"), F.col("date").alias("_day"), "close")
    inst = instruments.where(F.col("asset_id").isNotNull())
    return (inst.join(c, (F.col("asset_id") == F.col("_sym")) & (F.col("updated_at") == F.col("_day")))
            .select("asset_name", "asset_id", "updated_at", "price", "close",
                    F.try_divide(F.col("price") - F.col("close"), F.col("close")).alias("rel_diff")))


def stale_instrument_prices(instruments: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Instruments whose price date is more than ``days`` before ``as_of``."""
    day = F.lit(as_of).cast("date")
    return (instruments.where(F.col("updated_at") < F.date_sub(day, days))
            .select("asset_name", "asset_id", "price", "currency", "updated_at",
                    F.datediff(day, F.col("updated_at")).alias("age_days")))


def refreshed_instruments(instruments: DataFrame, closes: DataFrame, ledger: DataFrame) -> DataFrame:
    """The instrument list with every price brought up to its ticker's latest close.

    Days whose closes disagree are passed over. A price never goes back in time,
    and a lump-sum instrument keeps its price, which is a total value.
    """
    days = (closes.where(F.col("close").isNotNull()).groupBy("symbol", "date")
            .agg(F.min("close").alias("close"), F.max("close").alias("_most")))
    latest = (days.where(F.col("close") == F.col("_most")).groupBy("symbol")
              .agg(F.max(F.struct("date", "close")).alias("_last")))
    lumps = (ledger.where(is_lump("amounts")).select(F.col("asset_name").alias("_lump")).distinct())
    newer = F.col("_lump").isNull() & (F.col("_last.date") >= F.col("updated_at"))
    renewed = {"price": F.when(newer, F.col("_last.close")).otherwise(F.col("price")),
               "updated_at": F.when(newer, F.col("_last.date")).otherwise(F.col("updated_at"))}
    return (instruments.join(latest, F.col("asset_id") == F.col("symbol"), "left")
            .join(lumps, F.col("asset_name") == F.col("_lump"), "left")
            .select(*(renewed.get(c, F.col(c)).alias(c) for c in instruments.columns)))
