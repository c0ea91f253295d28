"""NOK conversion, positions, the portfolio fact and its three reports.

The chain is ledger -> trades in NOK -> positions -> fact -> reports.  Every
step is a DataFrame expression; Catalyst prunes columns and pushes filters to
the Parquet scans, partial aggregation runs before each shuffle, and only the
daily rate table (bounded by the calendar) is ever broadcast, after a size
check.  Instruments are joined by exact name as the reports define it, so a
name listed twice multiplies rows; ``checks.instrument_name_repeats``
reports such names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.functions import LUMP, is_lump, line_cost, to_nok
from fjordfolio.operators.checks import BALANCE_MISMATCH
from fjordfolio.operators.fx import latest_fx, with_rate_date

POSITION_KEYS = ("asset_name", "strategy_name", "strategy_details")
CLASSIFICATION = ("main_group", "sub_group", "sector", "region", "sub_region")


# ---------------------------------------------------------------- staging

def stage_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger's nine columns with ``version`` named ``transaction_version``."""
    return ledger.select("date", "asset_name", "asset_id", "price", "currency", "amounts",
                         "strategy_name", "strategy_details",
                         F.col("version").alias("transaction_version"))


def stage_instruments(instruments: DataFrame) -> DataFrame:
    return instruments.select("asset_name", "asset_id", *CLASSIFICATION, "price", "currency",
                              "updated_at")


def stage_strategies(strategies: DataFrame) -> DataFrame:
    return strategies.select(F.col("name").alias("strategy_name"))


def stage_rates(fx: DataFrame) -> DataFrame:
    return fx.select("date", "usdnok", "nokkrw")


# ---------------------------------------------------------------- conversion

def _converted_trades(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return joined.select(
        "date", *extra, "asset_name", "asset_id",
        to_nok("price", "currency", "usdnok", "nokkrw").alias("price"),
        F.col("currency").alias("original_currency"), "amounts", "strategy_name",
        "strategy_details", F.col("version").alias("transaction_version"))


def transactions_in_nok(ledger: DataFrame, fx: DataFrame) -> DataFrame:
    """Each trade with its unit price in NOK at the trade date's stored rate.

    A trade meets every stored rate row of its date (k rows give k rows, none
    gives one row with no rate).  The rate table is broadcast after a size
    check, so the ledger is never shuffled for this join.
    """
    rates = fx.select(F.col("date").alias("_rate_day"), "usdnok", "nokkrw")
    joined = ledger.join(rates, ledger["date"] == F.col("_rate_day"), "left")
    return _converted_trades(joined)


def transactions_in_nok_asof(ledger: DataFrame, fx: DataFrame) -> DataFrame:
    """Each trade priced with the rows of the latest stored rate date on or before it.

    Weekend and holiday trades take the previous business day's rate.  The
    as-of step maps dates through a small calendar, then joins the rate rows of
    ``rate_date`` with a checked broadcast; no range join, no ledger shuffle.
    """
    dated = with_rate_date(ledger, fx)
    rates = fx.select(F.col("date").alias("_rate_day"), "usdnok", "nokkrw")
    joined = dated.join(rates, F.col("rate_date") == F.col("_rate_day"), "left")
    return _converted_trades(joined, extra=("rate_date",))


def instruments_in_nok(instruments: DataFrame, fx: DataFrame) -> DataFrame:
    """Instruments priced in NOK at the latest stored rate, whatever ``updated_at`` says.

    Each instrument meets every row of the latest date; an empty rate table
    keeps the instruments with no rate.  The latest rows are a handful, so
    they are broadcast after a size check.
    """
    newest = fx.agg(F.max("date")).scalar()
    latest = latest_fx(fx).select(F.col("date").alias("_rate_day"), "usdnok", "nokkrw")
    joined = (instruments.withColumn("_latest_day", newest)
              .join(latest, F.col("_latest_day") == F.col("_rate_day"), "left"))
    return joined.select("asset_name", "asset_id", *CLASSIFICATION,
                         to_nok("price", "currency", "usdnok", "nokkrw").alias("price"),
                         F.col("currency").alias("original_currency"), "updated_at")


# ---------------------------------------------------------------- positions

def _net_positions(trades_nok: DataFrame) -> DataFrame:
    lump = F.max(is_lump("amounts")).alias("lump")
    units = F.sum("amounts").alias("units")
    cost = F.sum(line_cost("price", "amounts")).alias("purchase_sum")
    return (trades_nok.groupBy(*POSITION_KEYS).agg(lump, units, cost)
            .select(*POSITION_KEYS,
                    F.when(F.col("lump"), F.lit(LUMP)).otherwise(F.col("units"))
                    .cast("bigint").alias("purchase_amounts"),
                    "purchase_sum",
                    F.when(~F.col("lump") & (F.col("units") != 0),
                           F.try_divide(F.col("purchase_sum"), F.col("units")))
                    .alias("average_purchase_price")))


def positions_from_trades(trades_nok: DataFrame, instruments: DataFrame) -> DataFrame:
    """Net units and NOK cost per (instrument, strategy, note), with the ticker.

    Aggregation runs before the instrument join (partial aggregation on the
    map side collapses a hot instrument's trades before any shuffle).  Each
    position then meets instruments of the same name: m matches give m rows.
    """
    nets = _net_positions(trades_nok)
    tickers = instruments.select(F.col("asset_name").alias("_name"), "asset_id")
    return (nets.join(tickers, nets["asset_name"] == F.col("_name"), "left")
            .select("asset_name", "asset_id", "strategy_name", "strategy_details",
                    "purchase_amounts", "purchase_sum", "average_purchase_price"))


def positions(ledger: DataFrame, fx: DataFrame, instruments: DataFrame) -> DataFrame:
    """Positions costed at trade-date rates."""
    return positions_from_trades(transactions_in_nok(ledger, fx), instruments)


def positions_with_filled_rates(ledger: DataFrame, fx: DataFrame,
                                instruments: DataFrame) -> DataFrame:
    """Positions costed at the latest rate on or before each trade date."""
    return positions_from_trades(transactions_in_nok_asof(ledger, fx), instruments)


def position_status_from(positions_df: DataFrame, instruments_nok: DataFrame) -> DataFrame:
    """The portfolio fact: each position valued at the instrument's NOK price.

    A lump-sum position is worth the instrument price itself; others the price
    times units.  Unmatched instruments give a NULL balance; closed positions
    stay.
    """
    prices = instruments_nok.select(F.col("asset_name").alias("_name"),
                                    F.col("price").alias("_nok_price"))
    joined = positions_df.join(prices, positions_df["asset_name"] == F.col("_name"), "left")
    balance = F.when(is_lump("purchase_amounts"), F.col("_nok_price")) \
        .otherwise(F.col("_nok_price") * F.col("purchase_amounts"))
    return joined.select("asset_name", "asset_id", "strategy_name", "strategy_details",
                         "purchase_amounts", "purchase_sum", balance.alias("balance"))


def position_status(ledger: DataFrame, fx: DataFrame, instruments: DataFrame) -> DataFrame:
    return position_status_from(positions(ledger, fx, instruments),
                                instruments_in_nok(instruments, fx))


# ---------------------------------------------------------------- reports

def _profit_pct(units: Column, balance: Column, cost: Column) -> Column:
    """Return in percent; NULL for no units, a near-zero balance, a zero cost or NULL input."""
    return (F.when(units.isNull() | balance.isNull() | cost.isNull(), F.lit(None))
            .when(units == 0, F.lit(None))
            .when(F.abs(balance) < 0.01, F.lit(None))
            .otherwise(F.try_divide(balance - cost, cost) * F.lit(100.0)))


def status_by_instrument(fact: DataFrame, instruments_nok: DataFrame) -> DataFrame:
    """Totals, profit and return per instrument name, then its classification.

    A lump-sum value is counted once per instrument (the mean of its
    positions' balances); a balance of exactly the lump marker is kept as the
    marker, as the fact defines it.
    """
    lump = F.max(is_lump("purchase_amounts"))
    marker_balance = F.max(F.col("balance") == F.lit(float(LUMP)))
    agg = fact.groupBy("asset_name").agg(
        lump.alias("lump"),
        F.sum("purchase_amounts").alias("units"),
        F.sum("purchase_sum").alias("purchase_sum"),
        F.avg("balance").alias("avg_balance"),
        F.sum("balance").alias("sum_balance"),
        F.coalesce(marker_balance, F.lit(False)).alias("marker"),
    )
    units = F.when(F.col("lump"), F.lit(LUMP)).otherwise(F.col("units")).cast("bigint")
    balance = (F.when(F.col("lump"), F.col("avg_balance"))
               .when(F.col("marker"), F.lit(float(LUMP)))
               .otherwise(F.col("sum_balance")))
    totals = agg.select(
        "asset_name", units.alias("purchase_amounts"), "purchase_sum", balance.alias("balance"),
        F.when(~F.col("lump") & (F.col("units") != 0),
               F.try_divide(F.col("purchase_sum"), F.col("units")))
        .alias("average_purchase_price"))
    totals = totals.select(
        "*", (F.col("balance") - F.col("purchase_sum")).alias("profit"),
        _profit_pct(F.col("purchase_amounts"), F.col("balance"), F.col("purchase_sum"))
        .alias("profit_percentage"))
    labels = instruments_nok.select(F.col("asset_name").alias("_name"), "asset_id",
                                    *CLASSIFICATION)
    return (totals.join(labels, totals["asset_name"] == F.col("_name"), "left")
            .select("asset_name", "asset_id", *CLASSIFICATION, "purchase_amounts",
                    "purchase_sum", "balance", "profit", "profit_percentage",
                    "average_purchase_price"))


def status_by_strategy(fact: DataFrame) -> DataFrame:
    """Totals, profit and return per strategy.

    Cost and value are plain sums, so a lump-sum value held in several
    positions counts once per position.  ``average_purchase_price`` is cost
    weighted by units (``sum(cost * units) / sum(units)``), kept as the
    reports have always defined it; it is not a unit price.
    """
    agg = fact.groupBy("strategy_name").agg(
        F.max(is_lump("purchase_amounts")).alias("lump"),
        F.sum("purchase_amounts").alias("units"),
        F.sum("purchase_sum").alias("purchase_sum"),
        F.sum("balance").alias("balance"),
        F.sum(F.col("purchase_sum") * F.col("purchase_amounts")).alias("weighted"))
    units = F.when(F.col("lump"), F.lit(LUMP)).otherwise(F.col("units")).cast("bigint")
    out = agg.select(
        "strategy_name", units.alias("purchase_amounts"), "purchase_sum", "balance",
        (F.col("balance") - F.col("purchase_sum")).alias("profit"),
        F.when(~F.col("lump") & (F.col("units") != 0),
               F.try_divide(F.col("weighted"), F.col("units"))).alias("average_purchase_price"))
    return out.select(
        "strategy_name", "purchase_amounts", "purchase_sum", "balance", "profit",
        _profit_pct(F.col("purchase_amounts"), F.col("balance"), F.col("purchase_sum"))
        .alias("profit_percentage"), "average_purchase_price")


def status_by_asset_group(by_instrument: DataFrame) -> DataFrame:
    """Cost, value, profit and portfolio share per main asset group.

    The three sums are independent, so with NULLs profit need not equal value
    minus cost.  The share's denominator is a window over the group rows,
    whose number is the number of main groups.
    """
    agg = by_instrument.groupBy(F.col("main_group").alias("asset_main_group")).agg(
        F.sum("purchase_sum").alias("purchase_sum"),
        F.sum("balance").alias("balance"),
        F.sum("profit").alias("profit"))
    total = F.sum("balance").over(Window.partitionBy())
    cost, bal = F.col("purchase_sum"), F.col("balance")
    pct = (F.when(cost.isNull() | bal.isNull() | (cost == 0) | (F.abs(bal) < 0.01), F.lit(None))
           .otherwise(F.try_divide(bal - cost, cost) * F.lit(100.0)))
    return agg.select("asset_main_group", "purchase_sum", "balance",
                      (F.try_divide(bal, total) * F.lit(100.0)).alias("balance_percentage"),
                      "profit", pct.alias("profit_percentage"))


def balance_consistency(by_instrument: DataFrame, by_group: DataFrame,
                        by_strategy: DataFrame) -> DataFrame:
    """One row 'Sum mismatch between balance views' when the instrument total
    differs from the group or strategy total by 0.01 or more; else no rows.

    The three views' balances are tagged, unioned and summed per tag in one
    global aggregation, so the three totals come from a single plan in which
    Spark reuses the shared fact computation; a NULL total fails nothing.
    """
    tagged = (by_instrument.select(F.lit("a").alias("_view"), "balance")
              .unionByName(by_group.select(F.lit("g").alias("_view"), "balance"))
              .unionByName(by_strategy.select(F.lit("s").alias("_view"), "balance")))
    totals = tagged.agg(*(F.sum(F.when(F.col("_view") == v, F.col("balance"))).alias(v)
                          for v in ("a", "g", "s")))
    mismatch = (F.abs(F.col("a") - F.col("g")) >= 0.01) | (F.abs(F.col("a") - F.col("s")) >= 0.01)
    return totals.where(F.coalesce(mismatch, F.lit(False))) \
        .select(F.lit(BALANCE_MISMATCH).alias("error_message"))
