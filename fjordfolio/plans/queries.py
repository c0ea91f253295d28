"""Ready-to-run queries: each takes a Spark session and a data folder.

A data folder holds the warehouse tables as Parquet datasets named
``<table>.parquet``.  Every function reads the tables it needs with their
declared schemas and returns a lazy DataFrame (jobs that must publish tables
write them first and return the published result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjordfolio.operators import checks, fx, portfolio, prices, repairs, reports
from fjordfolio.plans import jobs
from fjordfolio.sources.sinks import checkpoint_dir, new_run_dir, warehouse_dir, write_table
from fjordfolio.streaming import jobs as streams
from fjordfolio.streaming import trades
from fjordfolio.sources.tables import read_table, table_path

# Default report day and look-back windows.
DEFAULT_AS_OF = "2026-12-31"
STALE_PRICE_DAYS = 30
RATE_HISTORY_DAYS = 730


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _fact(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.position_status(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"),
                                     _t(spark, d, "instruments"))


def _instruments_nok(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.instruments_in_nok(_t(spark, d, "instruments"), _t(spark, d, "fx_rates"))


def _by_instrument(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.status_by_instrument(_fact(spark, d), _instruments_nok(spark, d))


# ---------------------------------------------------------------- conversion and positions

def transactions_in_nok(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.transactions_in_nok(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"))


def transactions_in_nok_asof(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.transactions_in_nok_asof(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"))


def instruments_in_nok(spark: SparkSession, d: str) -> DataFrame:
    return _instruments_nok(spark, d)


def positions(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.positions(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"),
                               _t(spark, d, "instruments"))


def positions_with_filled_rates(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.positions_with_filled_rates(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"),
                                                 _t(spark, d, "instruments"))


def position_status(spark: SparkSession, d: str) -> DataFrame:
    return _fact(spark, d)


def status_by_instrument(spark: SparkSession, d: str) -> DataFrame:
    return _by_instrument(spark, d)


def status_by_strategy(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.status_by_strategy(_fact(spark, d))


def status_by_asset_group(spark: SparkSession, d: str) -> DataFrame:
    return portfolio.status_by_asset_group(_by_instrument(spark, d))


def balance_consistency_check(spark: SparkSession, d: str) -> DataFrame:
    fact = _fact(spark, d)
    by_inst = portfolio.status_by_instrument(fact, _instruments_nok(spark, d))
    return portfolio.balance_consistency(by_inst, portfolio.status_by_asset_group(by_inst),
                                         portfolio.status_by_strategy(fact))


def staged_sources(spark: SparkSession, d: str) -> DataFrame:
    return jobs.staged_sources(spark, d)


def build_portfolio_reports(spark: SparkSession, d: str) -> DataFrame:
    return jobs.build_portfolio_reports(spark, d)


# ---------------------------------------------------------------- reports

def closed_positions(spark: SparkSession, d: str) -> DataFrame:
    return reports.closed_positions(positions(spark, d))


def lump_sum_positions(spark: SparkSession, d: str) -> DataFrame:
    return reports.lump_sum_positions(_fact(spark, d))


def top_positions_by_balance(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_positions_by_balance(_fact(spark, d), k=10)


def strategy_allocation_shares(spark: SparkSession, d: str) -> DataFrame:
    return reports.strategy_allocation_shares(status_by_strategy(spark, d))


def status_rollup_by_region(spark: SparkSession, d: str) -> DataFrame:
    return reports.status_rollup_by_region(_by_instrument(spark, d))


def currency_exposure(spark: SparkSession, d: str) -> DataFrame:
    return reports.currency_exposure(_fact(spark, d), _instruments_nok(spark, d))


def strategy_group_allocation(spark: SparkSession, d: str) -> DataFrame:
    return reports.strategy_group_allocation(_fact(spark, d), _instruments_nok(spark, d))


def monthly_net_investment(spark: SparkSession, d: str) -> DataFrame:
    return reports.monthly_net_investment(transactions_in_nok(spark, d))


def holdings_timeline(spark: SparkSession, d: str) -> DataFrame:
    return reports.holdings_timeline(_t(spark, d, "ledger"))


def instrument_trade_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.instrument_trade_summary(_t(spark, d, "ledger"))


def trade_price_outliers(spark: SparkSession, d: str) -> DataFrame:
    return reports.trade_price_outliers(_t(spark, d, "ledger"))


def approx_trade_price_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_trade_price_quantiles(transactions_in_nok(spark, d))


def approx_distinct_instruments_by_strategy(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_instruments_by_strategy(_t(spark, d, "ledger"))


def unconvertible_trades(spark: SparkSession, d: str) -> DataFrame:
    return reports.unconvertible_trades(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"))


def portfolio_value_history(spark: SparkSession, d: str) -> DataFrame:
    return reports.portfolio_value_history(_t(spark, d, "ledger"), _t(spark, d, "daily_closes"),
                                           _t(spark, d, "fx_rates"), _t(spark, d, "instruments"))


def currency_effect(spark: SparkSession, d: str) -> DataFrame:
    return reports.currency_effect(_t(spark, d, "ledger"), _t(spark, d, "fx_rates"), _fact(spark, d))


def unused_strategies(spark: SparkSession, d: str) -> DataFrame:
    strat, led = _t(spark, d, "strategies"), _t(spark, d, "ledger")
    used = led.select("strategy_name").where("strategy_name IS NOT NULL").distinct()
    names = strat.where("name IS NOT NULL").selectExpr("name AS strategy_name").distinct()
    return names.join(used, "strategy_name", "left_anti")


# ---------------------------------------------------------------- data tests

def run_data_tests(spark: SparkSession, d: str) -> DataFrame:
    led, rates, inst, strat = (_t(spark, d, n) for n in
                               ("ledger", "fx_rates", "instruments", "strategies"))
    fact = portfolio.position_status(led, rates, inst)
    by_inst = portfolio.status_by_instrument(fact, portfolio.instruments_in_nok(inst, rates))
    agree = portfolio.balance_consistency(by_inst, portfolio.status_by_asset_group(by_inst),
                                          portfolio.status_by_strategy(fact))
    results = checks.data_test_results(led, rates, inst, strat, fact, agree)
    return write_table(results, f"{new_run_dir(spark, 'data_tests')}/results")


def rate_null_check(spark: SparkSession, d: str) -> DataFrame:
    return checks.rate_null_check(_t(spark, d, "fx_rates"))


def unique_value_check(spark: SparkSession, d: str) -> DataFrame:
    return checks.unique_value_check(_t(spark, d, "fx_rates"), _t(spark, d, "strategies"))


def instrument_name_repeats(spark: SparkSession, d: str) -> DataFrame:
    return checks.instrument_name_repeats(_t(spark, d, "instruments"))


def negative_status_check(spark: SparkSession, d: str) -> DataFrame:
    return checks.negative_status_check(_fact(spark, d))


def required_column_nulls(spark: SparkSession, d: str) -> DataFrame:
    return checks.required_column_nulls(
        {n: _t(spark, d, n) for n in ("ledger", "instruments", "fx_rates")})


def ledger_key_repeats(spark: SparkSession, d: str) -> DataFrame:
    return checks.ledger_key_repeats(_t(spark, d, "ledger"))


def ledger_orphan_references(spark: SparkSession, d: str) -> DataFrame:
    return checks.ledger_orphan_references(_t(spark, d, "ledger"), _t(spark, d, "instruments"),
                                           _t(spark, d, "strategies"))


# ---------------------------------------------------------------- market prices

def closing_price_lookup(spark: SparkSession, d: str) -> DataFrame:
    return prices.closing_price_lookup(_t(spark, d, "ledger"), _t(spark, d, "daily_closes"))


def closing_price_asof(spark: SparkSession, d: str) -> DataFrame:
    return prices.closing_price_asof(_t(spark, d, "ledger"), _t(spark, d, "daily_closes"))


def daily_close_corrections(spark: SparkSession, d: str) -> DataFrame:
    return prices.daily_close_corrections(_t(spark, d, "daily_closes"))


def instrument_price_vs_close(spark: SparkSession, d: str) -> DataFrame:
    return prices.instrument_price_vs_close(_t(spark, d, "instruments"),
                                            _t(spark, d, "daily_closes"))


def stale_instrument_prices(spark: SparkSession, d: str) -> DataFrame:
    return prices.stale_instrument_prices(_t(spark, d, "instruments"), DEFAULT_AS_OF,
                                          STALE_PRICE_DAYS)


# ---------------------------------------------------------------- rates

def latest_fx(spark: SparkSession, d: str) -> DataFrame:
    return fx.latest_fx(_t(spark, d, "fx_rates"))


def fx_date_spine(spark: SparkSession, d: str) -> DataFrame:
    return fx.fx_date_spine(_t(spark, d, "fx_rates"))


def forward_fill_fx(spark: SparkSession, d: str) -> DataFrame:
    return fx.forward_fill_fx(_t(spark, d, "fx_rates"))


def rate_coverage_gaps(spark: SparkSession, d: str) -> DataFrame:
    return fx.rate_coverage_gaps(_t(spark, d, "fx_rates"))


def fx_monthly_average(spark: SparkSession, d: str) -> DataFrame:
    return fx.fx_monthly_average(_t(spark, d, "fx_rates"))


def parse_rate_feed(spark: SparkSession, d: str) -> DataFrame:
    return fx.parse_rate_feed(_t(spark, d, "rate_feed"))


def trailing_rate_history(spark: SparkSession, d: str) -> DataFrame:
    return fx.trailing_rate_history(_t(spark, d, "rate_feed"), DEFAULT_AS_OF, RATE_HISTORY_DAYS)


def cross_rates(spark: SparkSession, d: str) -> DataFrame:
    return fx.cross_rates(_t(spark, d, "rate_feed"))


def first_complete_day(spark: SparkSession, d: str) -> DataFrame:
    return fx.first_complete_day(_t(spark, d, "rate_feed"))


def rate_document_summary(spark: SparkSession, d: str) -> DataFrame:
    return fx.rate_document_summary(_t(spark, d, "rate_feed"))


def feed_vs_stored_rates(spark: SparkSession, d: str) -> DataFrame:
    return fx.feed_vs_stored_rates(_t(spark, d, "rate_feed"), _t(spark, d, "fx_rates"))


def refresh_daily_rates(spark: SparkSession, d: str) -> DataFrame:
    return jobs.refresh_daily_rates(spark, d)


def load_rate_history(spark: SparkSession, d: str) -> DataFrame:
    return jobs.load_rate_history(spark, d)


# ---------------------------------------------------------------- sheet exports


def ledger_parse_errors(spark: SparkSession, d: str) -> DataFrame:
    return jobs.ledger_parse_errors(spark, d)


def ingest_ledger_export(spark: SparkSession, d: str) -> DataFrame:
    return jobs.ingest_ledger_export(spark, d)


def apply_all_exports(spark: SparkSession, d: str) -> DataFrame:
    return jobs.apply_all_exports(spark, d)


def reconcile_ledger_with_sheet(spark: SparkSession, d: str) -> DataFrame:
    return jobs.reconcile_ledger_with_sheet(spark, d)


def sheet_row_history(spark: SparkSession, d: str) -> DataFrame:
    return jobs.sheet_row_history(spark, d)


# ---------------------------------------------------------------- income and open cost


def refresh_instrument_prices(spark: SparkSession, d: str) -> DataFrame:
    return jobs.refresh_instrument_prices(spark, d)


# ---------------------------------------------------------------- repairs of the sheet

def orphan_name_suggestions(spark: SparkSession, d: str) -> DataFrame:
    return repairs.orphan_name_suggestions(_t(spark, d, "ledger"), _t(spark, d, "instruments"),
                                           _t(spark, d, "strategies"))


def near_repeat_trades(spark: SparkSession, d: str) -> DataFrame:
    return repairs.near_repeat_trades(_t(spark, d, "ledger"))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, d: str, job: str) -> tuple[str, str]:
    """Output table and checkpoint of a stream over ``d``.

    The checkpoint records which files reached which table, so its folder is
    keyed by both the source and the table location: a new warehouse starts
    a new stream instead of resuming one whose output lives elsewhere.
    """
    table = f"{warehouse_dir(spark)}/{job}/{jobs.folder_key(d)}/table"
    return table, f"{checkpoint_dir(spark)}/{job}/{jobs.folder_key(d + '|' + table)}"


def stream_export_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Run the export quarantine stream over the folder's exports until caught up."""
    sink, ckpt = _stream_dirs(spark, d, "stream_export_quarantine")
    streams.start_export_quarantine(spark, f"{table_path(d, 'ledger_export')}*", sink, ckpt) \
        .awaitTermination()
    return streams.read_quarantine(spark, sink)


def stream_rate_documents(spark: SparkSession, d: str) -> DataFrame:
    """Run the rate store stream over the folder's rate documents until caught up."""
    table, ckpt = _stream_dirs(spark, d, "stream_rate_documents")
    streams.start_rate_store(spark, f"{table_path(d, 'rate_feed')}*", table, ckpt).awaitTermination()
    return streams.read_rate_store(spark, table)


def stream_trades_in_nok(spark: SparkSession, d: str) -> DataFrame:
    """Run the trade conversion stream over the folder's exports and rate documents until caught up."""
    table, ckpt = _stream_dirs(spark, d, "stream_trades_in_nok")
    trades.start_trade_conversion(spark, f"{table_path(d, 'ledger_export')}*", f"{table_path(d, 'rate_feed')}*",
                                  table, ckpt).awaitTermination()
    return trades.read_converted_trades(spark, table)
