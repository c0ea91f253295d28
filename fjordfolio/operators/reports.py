"""Analytical reports over trades, positions and the portfolio fact.

Every report aggregates before it windows: windows are partitioned by a key
whose rows are already reduced to one per (key, day) or per (key, group), so
no window sees a hot instrument's raw trades.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.functions import is_lump, line_cost, share_pct, to_nok
from fjordfolio.operators.fx import with_rate_date
from fjordfolio.operators.income import with_nok

FACT_COLUMNS = ("asset_name", "asset_id", "strategy_name", "strategy_details",
                "purchase_amounts", "purchase_sum", "balance")


def closed_positions(positions_df: DataFrame) -> DataFrame:
    """Fully sold positions and the NOK profit realized on them."""
    return (positions_df.where(F.col("purchase_amounts") == 0)
            .select("asset_name", "asset_id", "strategy_name", "strategy_details", "purchase_sum",
                    (-F.col("purchase_sum")).alias("realized_profit")))


def lump_sum_positions(fact: DataFrame) -> DataFrame:
    """Lump-sum positions with cost, value and profit in NOK."""
    profit = F.col("balance") - F.col("purchase_sum")
    return (fact.where(is_lump("purchase_amounts"))
            .select("asset_name", "asset_id", "strategy_name", "strategy_details",
                    "purchase_sum", "balance", profit.alias("profit"),
                    (F.try_divide(profit, F.col("purchase_sum")) * F.lit(100.0))
                    .alias("profit_percentage")))


def top_positions_by_balance(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable positions.

    Ties on value, names and cost are broken by ticker so the ranking is
    repeatable.

    ``orderBy().limit()`` plans as a take-ordered operator: each task keeps
    its own top ``k`` and only those reach the final merge, so no full sort
    or shuffle of the fact happens.
    """
    order = [F.col("balance").desc(), F.col("asset_name").asc_nulls_first(),
             F.col("strategy_name").asc_nulls_first(),
             F.col("strategy_details").asc_nulls_first(), F.col("purchase_sum").desc(),
             F.col("asset_id").asc_nulls_first()]
    top = fact.where(F.col("balance").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *FACT_COLUMNS)


def strategy_allocation_shares(by_strategy: DataFrame) -> DataFrame:
    """Each strategy's share of total value; the total spans the strategy rows only."""
    total = F.sum("balance").over(Window.partitionBy())
    return by_strategy.select("strategy_name", "balance",
                              share_pct(F.col("balance"), total).alias("balance_percentage"))


def status_rollup_by_region(by_instrument: DataFrame) -> DataFrame:
    """Cost, value and profit per (region, sub-region), per region, and in total.

    The total is there even without instruments. Regions and the total are summed
    from the few rows of the level below.
    """
    sums = ["purchase_sum", "balance", "profit"]
    lowest = by_instrument.groupBy("region", "sub_region").agg(
        *(F.sum(c).alias(c) for c in sums), F.count(F.lit(1)).alias("n_instruments"))
    count = F.coalesce(F.sum("n_instruments"), F.lit(0)).cast("bigint").alias("n_instruments")
    above = [F.sum(c).alias(c) for c in sums] + [count]
    none = F.lit(None).cast("string")
    levels = {"sub_region": lowest, "region": lowest.groupBy("region").agg(*above).withColumn("sub_region", none),
              "total": lowest.agg(*above).withColumns({"region": none, "sub_region": none})}
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(level).alias("level"), "region", "sub_region", *sums, "n_instruments")
        for level, rows in levels.items()))


def currency_exposure(fact: DataFrame, instruments_nok: DataFrame) -> DataFrame:
    """Portfolio value split by the currency each instrument is priced in."""
    cur = instruments_nok.select(F.col("asset_name").alias("_name"), "original_currency")
    joined = fact.join(cur, fact["asset_name"] == F.col("_name"), "left")
    agg = joined.groupBy("original_currency").agg(
        F.sum("balance").alias("balance"), F.count(F.lit(1)).alias("n_positions"))
    total = F.sum("balance").over(Window.partitionBy())
    return agg.select("original_currency", "balance", "n_positions",
                      share_pct(F.col("balance"), total).alias("balance_percentage"))


def strategy_group_allocation(fact: DataFrame, instruments_nok: DataFrame) -> DataFrame:
    """Value of each strategy split across main asset groups, with the split in percent."""
    grp = instruments_nok.select(F.col("asset_name").alias("_name"), "main_group")
    joined = fact.join(grp, fact["asset_name"] == F.col("_name"), "left")
    agg = joined.groupBy("strategy_name", "main_group").agg(F.sum("balance").alias("balance"))
    total = F.sum("balance").over(Window.partitionBy("strategy_name"))
    return agg.select("strategy_name", "main_group", "balance",
                      share_pct(F.col("balance"), total).alias("share"))


def monthly_net_investment(trades_nok: DataFrame) -> DataFrame:
    """Net NOK put into each strategy per calendar month, with trade counts."""
    return (trades_nok.groupBy("strategy_name", F.trunc("date", "month").alias("month"))
            .agg(F.sum(line_cost("price", "amounts")).alias("net_nok"),
                 F.count(F.lit(1)).alias("n_trades"),
                 F.count_if(F.col("price").isNull()).alias("n_unpriced"),
                 F.count_if(F.col("amounts") < 0).alias("n_sales")))


def holdings_timeline(ledger: DataFrame) -> DataFrame:
    """Running units per position after each trading day (lump sums excluded).

    Trades are first reduced to one row per (position, day), so the running
    window per position sees at most one row per calendar day.
    """
    keys = ["asset_name", "strategy_name", "strategy_details"]
    daily = (ledger.where(~is_lump("amounts")).groupBy(*keys, "date")
             .agg(F.sum("amounts").alias("units_delta"), F.count(F.lit(1)).alias("n_trades")))
    w = (Window.partitionBy(*keys).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(*keys, "date", "units_delta",
                        F.sum("units_delta").over(w).alias("units_held"), "n_trades")


def instrument_trade_summary(ledger: DataFrame) -> DataFrame:
    """Trading activity per instrument name."""
    return ledger.groupBy("asset_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_trades"), F.count_if(F.col("amounts") < 0).alias("n_sales"),
        F.count_distinct("strategy_name").alias("n_strategies"),
        F.coalesce(F.max(is_lump("amounts")), F.lit(False)).alias("lump"),
        F.sum(F.when(~is_lump("amounts"), F.col("amounts"))).alias("net_units"))


# Buckets per unit of natural log for the median's first pass: a bucket spans
# about 0.1 percent of value, so a group's histogram has at most a few
# thousand buckets per decade of prices it covers.
MEDIAN_BUCKETS_PER_LOG = 1000


def _value_bucket(value: Column) -> Column:
    """A bigint that never decreases as ``value`` grows (log scale, sign aware)."""
    scaled = F.floor(F.log(F.abs(value)) * F.lit(MEDIAN_BUCKETS_PER_LOG))
    offset = F.lit(2_000_000_000)
    return (F.when(value > 0, offset + scaled)
            .when(value < 0, -offset - scaled)
            .otherwise(F.lit(0))).cast("bigint")


def _rank_window(keys: list[str], order: str) -> Window:
    return (Window.partitionBy(*keys).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def lower_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median of ``value`` per ``keys``: the ceil(n/2)-th smallest value.

    Exact selection in two passes, so no window ever holds a group's rows:

    1. Rows are counted per (group, log-scale bucket of the value).  A running
       count over each group's buckets (a few thousand at most) finds the
       bucket holding the middle rank and how many rows lie below it.
    2. Only rows of that one bucket per group are counted per distinct value,
       and a running count over those values finds the exact one.

    Both passes aggregate before they shuffle, so a hot group's rows collapse
    map-side into bucket counts.  NULL values are ignored.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, value) \
        .withColumn("_bucket", _value_bucket(F.col(value)))
    hist = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(_rank_window(keys, "_bucket"))
    total = F.sum("_c").over(Window.partitionBy(*keys))
    ranked = hist.select(*keys, "_bucket", "_c", upto.alias("_upto"), total.alias("_n"))
    target = F.ceil(F.col("_n") / 2)
    middle = (ranked.where((F.col("_upto") - F.col("_c") < target) & (F.col("_upto") >= target))
              .select(*keys, "_bucket", (F.col("_upto") - F.col("_c")).alias("_below"),
                      target.alias("_target")))
    inside = (rows.join(middle, [*keys, "_bucket"])
              .groupBy(*keys, value, "_below", "_target").agg(F.count(F.lit(1)).alias("_c")))
    upto_v = F.sum("_c").over(_rank_window(keys, value)) + F.col("_below")
    ranked_v = inside.select(*keys, value, "_c", "_target", upto_v.alias("_upto"))
    return (ranked_v.where((F.col("_upto") - F.col("_c") < F.col("_target"))
                           & (F.col("_upto") >= F.col("_target")))
            .select(*keys, F.col(value).alias("median")))


def trade_price_outliers(ledger: DataFrame, factor: float = 10.0) -> DataFrame:
    """Trades priced over ``factor`` times above or below their instrument's median."""
    rows = ledger.where(F.col("asset_name").isNotNull() & (F.col("price") > 0)
                        & ~is_lump("amounts"))
    med = lower_median(rows, ["asset_name", "currency"], "price")
    joined = rows.join(med, ["asset_name", "currency"])
    out = (F.col("price") > F.col("median") * factor) | (F.col("price") < F.col("median") / factor)
    return joined.where(out).select(
        "date", "asset_name", "currency", "price", "amounts", "strategy_name",
        F.col("median").alias("median_price"),
        (F.col("price") / F.col("median")).alias("ratio"))


def approx_trade_price_quantiles(trades_nok: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the NOK unit price per instrument.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks, so memory does not grow with a hot
    instrument.  Returned values are prices that occur in the group.
    """
    rows = trades_nok.where(F.col("asset_name").isNotNull() & F.col("price").isNotNull()
                            & ~is_lump("amounts"))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (rows.groupBy("asset_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("asset_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_distinct_instruments_by_strategy(ledger: DataFrame) -> DataFrame:
    """Approximate distinct instruments and exact trade count per strategy.

    One HyperLogLog sketch per strategy, merged across tasks. Strategies with up
    to a few hundred instruments are counted exactly by it.
    """
    names = F.hll_sketch_estimate(F.hll_sketch_agg("asset_name", F.lit(14)))
    return ledger.groupBy("strategy_name").agg(F.coalesce(names, F.lit(0)).alias("n_instruments"),
                                               F.count(F.lit(1)).alias("n_trades"))


def unconvertible_trades(ledger: DataFrame, fx: DataFrame) -> DataFrame:
    """Trades that get no NOK price, with the reason: currency, no_rate or zero_rate.

    Rates are reduced to one row per date before the join (bounded by the
    calendar), so each trade meets at most one rate summary.
    """
    per_day = fx.groupBy(F.col("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("nokkrw").isNotNull() & (F.col("nokkrw") != 0)).alias("_krw_ok"),
        F.count_if(F.col("usdnok").isNotNull()).alias("_usd_ok"))
    joined = ledger.join(per_day, ledger["date"] == F.col("_day"), "left")
    cur = F.col("currency")
    reason = (F.when(~cur.isin("NOK", "USD", "KRW") | cur.isNull(), F.lit("currency"))
              .when(cur.isin("USD", "KRW") & F.col("_rows").isNull(), F.lit("no_rate"))
              .when((cur == "KRW") & (F.col("_krw_ok") == 0), F.lit("zero_rate")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("reason", "date", "asset_name", "currency", "price", "amounts",
                    "strategy_name"))


def _lump_sum_changes(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Changes (currency, date, delta) in the value of lump sums.

    A payment adds its price. On the day an instrument's total value was last
    recorded, that value takes the place of all payments up to then.
    """
    paid = (ledger.where(is_lump("amounts")).groupBy("asset_name", "currency", "date")
            .agg(F.sum("price").alias("delta")))
    recorded = (instruments.where(F.col("price").isNotNull() & F.col("updated_at").isNotNull())
                .groupBy(F.col("asset_name").alias("_name"))
                .agg(F.max(F.struct("updated_at", "price", "currency")).alias("_now")))
    replaced = paid.join(recorded, (F.col("asset_name") == F.col("_name"))
                         & (F.col("date") <= F.col("_now.updated_at")))
    return (paid.select("currency", "date", "delta")
            .union(replaced.select("currency", "_now.updated_at", -F.col("delta")))
            .union(replaced.select("_name", "_now").distinct()
                   .select("_now.currency", "_now.updated_at", "_now.price")))


def portfolio_value_history(ledger: DataFrame, closes: DataFrame, fx: DataFrame,
                            instruments: DataFrame) -> DataFrame:
    """Daily NOK market value of all holdings over the whole history.

    ``value_nok`` is units held times the latest close on or before the day, in
    the instrument's currency, converted at the latest stored rate on or before
    the day.  A trade without a ticker takes that of its instrument's name.
    Units without any ticker, or without a close so far, have no known value.

    ``lump_sum_nok`` is the value of lump sums, which carry no unit count: what
    was paid until the day the instrument's total value was recorded, and that
    value from then on, once per instrument.  Holdings of a currency with no NOK
    rate are summed separately in their own units, lump sums apart again.

    Instead of expanding every (instrument, day), each instrument contributes
    value *changes* on the days its units or its close change; changes are
    summed per (currency, day), accumulated per currency over a calendar made
    with ``sequence`` and converted at the as-of rate.  Rows grow with trades,
    closes and days, never with instruments times days.
    """
    tickers = (instruments.where(F.col("asset_id").isNotNull()).groupBy(F.col("asset_name").alias("_name"))
               .agg(F.max(F.struct("updated_at", "asset_id"))["asset_id"].alias("_ticker")))
    nameless = F.when(F.col("asset_id").isNull(), F.col("asset_name")).alias("asset_name")
    units = (ledger.where(~is_lump("amounts")).groupBy("asset_id", nameless, "date")
             .agg(F.sum("amounts").alias("units_delta"))
             .join(tickers, F.col("asset_name") == F.col("_name"), "left")
             .withColumn("symbol", F.coalesce("asset_id", "_ticker")).where(F.col("symbol").isNotNull())
             .groupBy("symbol", "date").agg(F.sum("units_delta").alias("units_delta")))
    day_close = (closes.where(F.col("close").isNotNull()).groupBy("symbol", "date")
                 .agg(F.max("close").alias("day_close")))
    events = units.join(day_close, ["symbol", "date"], "full_outer")
    run = (Window.partitionBy("symbol").orderBy("date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = events.select(
        "symbol", "date",
        (F.coalesce(F.sum("units_delta").over(run), F.lit(0))
         * F.last("day_close", ignorenulls=True).over(run)).alias("local"))
    prev = Window.partitionBy("symbol").orderBy("date")
    deltas = held.select(
        "symbol", "date",
        (F.coalesce("local", F.lit(0.0))
         - F.coalesce(F.lag("local").over(prev), F.lit(0.0))).alias("delta"))
    currency = (instruments.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
                .agg(F.max(F.struct("updated_at", "currency"))["currency"].alias("currency")))
    per_cur = (deltas.join(currency, deltas["symbol"] == currency["asset_id"], "left")
               .select("currency", "date", "delta", F.lit(0.0).alias("lump_delta"))
               .union(_lump_sum_changes(ledger, instruments).select("currency", "date", F.lit(0.0), "delta"))
               .groupBy("currency", "date")
               .agg(F.sum("delta").alias("delta"), F.sum("lump_delta").alias("lump_delta")))
    last_day = per_cur.agg(F.max("date")).scalar()
    calendar = (per_cur.groupBy("currency").agg(F.min("date").alias("_lo"))
                .select("currency", F.explode(F.sequence("_lo", last_day)).alias("date")))
    wc = (Window.partitionBy("currency").orderBy("date")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (calendar.join(per_cur, ["currency", "date"], "left")
             .select("currency", "date",
                     F.sum(F.coalesce("delta", F.lit(0.0))).over(wc).alias("local"),
                     F.sum(F.coalesce("lump_delta", F.lit(0.0))).over(wc).alias("lump_local")))
    # One rate row per date; a date stored twice takes its largest pair, so a
    # recomputed task after an executor loss picks the same row.
    day_rates = (fx.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("_rate_day"))
        .agg(F.max(F.struct("usdnok", "nokkrw")).alias("_r"))
        .select("_rate_day", "_r.usdnok", "_r.nokkrw"))
    priced = (with_rate_date(local, fx)
              .join(day_rates, F.col("rate_date") == F.col("_rate_day"), "left")
              .select("date", "local", to_nok("local", "currency", "usdnok", "nokkrw").alias("nok"),
                      "lump_local", to_nok("lump_local", "currency", "usdnok", "nokkrw").alias("lump_nok")))
    return (priced.groupBy("date").agg(
        F.sum("nok").alias("value_nok"),
        F.sum(F.when(F.col("nok").isNull() & (F.col("local") != 0), F.col("local")))
        .alias("unconverted_local_value"),
        F.sum("lump_nok").alias("lump_sum_nok"),
        F.sum(F.when(F.col("lump_nok").isNull() & (F.col("lump_local") != 0), F.col("lump_local")))
        .alias("unconverted_lump_sums"))
        .orderBy("date"))


def currency_effect(ledger: DataFrame, fx: DataFrame, fact: DataFrame) -> DataFrame:
    """Split each position's NOK profit into a price effect and a currency effect.

    ``purchase_sum`` prices every convertible trade at the latest rate on or
    before its date, so trades on days without a rate count.
    ``cost_at_latest_rate`` prices the same trades at today's rate.  Then ``currency_effect = cost_at_latest_rate -
    purchase_sum`` is what the currency move since purchase added, and
    ``price_effect = balance - cost_at_latest_rate`` is what the instrument's
    own price move added at today's rate; the two sum to the profit.  When the
    latest date holds several rate rows, the largest pair is used.  One row
    per fact row.
    """
    keys = ["asset_name", "strategy_name", "strategy_details"]
    newest = fx.where(F.col("date") == fx.agg(F.max("date")).scalar()) \
        .agg(F.max(F.struct("usdnok", "nokkrw")).alias("_r"))
    now_usdnok = newest.select("_r.usdnok").scalar()
    now_nokkrw = newest.select("_r.nokkrw").scalar()
    trades = with_nok(ledger, fx, "price").where(F.col("nok").isNotNull()).select(
        *keys, "amounts", "nok", to_nok("price", "currency", now_usdnok, now_nokkrw).alias("_now"))
    at_latest = trades.groupBy(*keys).agg(
        F.sum(line_cost("nok", "amounts")).alias("purchase_sum"),
        F.sum(line_cost("_now", "amounts")).alias("cost_at_latest_rate"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & fact[k].eqNullSafe(at_latest[k])
    joined = fact.drop("purchase_sum").join(at_latest, cond, "left")
    return joined.select(
        *(fact[k] for k in ("asset_name", "asset_id", "strategy_name", "strategy_details")),
        "purchase_sum", "cost_at_latest_rate", "balance",
        (F.col("balance") - F.col("cost_at_latest_rate")).alias("price_effect"),
        (F.col("cost_at_latest_rate") - F.col("purchase_sum")).alias("currency_effect"))
