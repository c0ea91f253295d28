"""Lists of what to mend on the sheet: misspelt names and trades typed twice."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordfolio.functions import strip_unicode


def _letters(name: Column | str) -> Column:
    """The letters and digits of a name in any script, lower-cased; NULL if it has none."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", F.lit("")), F.lit(""))


def _suggestions(ledger: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    names = listed.toDF("suggestion").where(F.col("suggestion").isNotNull()).distinct()
    used = (ledger.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_trades")))
    orphans = used.join(names, F.col("value") == F.col("suggestion"), "left_anti").withColumn("_key", _letters("value"))
    alike = names.withColumn("_alike", _letters("suggestion"))
    return (orphans.join(alike, F.col("_key") == F.col("_alike"), "left")
            .select(F.lit(column).alias("column"), "value", "suggestion", "n_trades"))


def orphan_name_suggestions(ledger: DataFrame, instruments: DataFrame, strategies: DataFrame) -> DataFrame:
    """Traded names that the reference lists lack, each with the listed names it probably means.

    Names are alike if their letters and digits are, whatever the case, spaces and
    punctuation. A name without any such match has one row with NULL. The ledger is
    counted per name before anything is joined.
    """
    return (_suggestions(ledger, "asset_name", instruments.select("asset_name"))
            .unionByName(_suggestions(ledger, "strategy_name", strategies.select("name"))))


def near_repeat_trades(ledger: DataFrame, days: int = 3, percent: float = 1.0) -> DataFrame:
    """Pairs of trades that were probably typed twice with a small difference.

    Both have the same currency and units, the same name but for case and outer
    spaces, dates at most ``days`` apart and prices at most ``percent`` apart. Exact
    repeats are one entry, with their number. Dates and prices are cut into steps of
    these sizes, and an entry meets only those in its own and the neighbouring steps.
    """
    entries = (ledger.where(F.col("asset_name").isNotNull() & (F.col("price") > 0))
               .groupBy("asset_name", "date", "price", "currency", "amounts").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("name", F.lower(strip_unicode("asset_name")))
               .withColumn("day", F.floor(F.unix_date("date") / (days + 1)))
               .withColumn("level", F.floor(F.ln("price") / max(math.log1p(percent / 100) * (1 + 1e-6), 1e-9))))
    first = entries.withColumnsRenamed({c: f"{c}_1" for c in ("asset_name", "date", "price", "n")})
    first = (first.withColumn("day", F.explode(F.array("day", F.col("day") + 1)))
             .withColumn("level", F.explode(F.array(F.col("level") - 1, "level", F.col("level") + 1))))
    second = entries.withColumnsRenamed({c: f"{c}_2" for c in ("asset_name", "date", "price", "n")})
    pairs = first.join(second, ["name", "currency", "amounts", "day", "level"])
    entry = lambda k: F.struct(*(F.col(f"{c}_{k}").alias(c) for c in ("date", "price", "asset_name")))
    near = (entry(1) < entry(2)) & (F.datediff("date_2", "date_1") <= days)
    low, high = F.least("price_1", "price_2"), F.greatest("price_1", "price_2")
    return pairs.where(near & (high <= low * (1 + percent / 100))).select(
        "asset_name_1", "date_1", "price_1", "asset_name_2", "date_2", "price_2", "currency", "amounts", "n_1", "n_2")
