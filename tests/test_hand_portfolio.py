"""A small portfolio worked out by hand, including lump sums, sales and unconvertible trades."""

from __future__ import annotations

import datetime as dt

import pytest

from fjordfolio.operators import checks, portfolio, reports

D = dt.date


@pytest.fixture(scope="module")
def book(spark):
    fx = spark.createDataFrame(
        [(D(2025, 1, 2), 10.0, 125.0), (D(2025, 1, 3), 11.0, 128.0), (D(2025, 1, 6), 12.0, 100.0)],
        "date date, usdnok double, nokkrw double")
    instruments = spark.createDataFrame([
        ("Alpha", "A1", "stock", 20.0, "USD"), ("Beta", "B1", "stock", 5000.0, "KRW"),
        ("Fund", "F1", "fund", 3000.0, "NOK"), ("Closed", "C1", "bond", 100.0, "NOK"),
        ("Euro", "E1", "bond", 10.0, "EUR"),
    ], "asset_name string, asset_id string, main_group string, price double, currency string") \
        .selectExpr("asset_name", "asset_id", "main_group", "CAST(NULL AS string) AS sub_group",
                    "CAST(NULL AS string) AS sector", "CAST(NULL AS string) AS region",
                    "CAST(NULL AS string) AS sub_region", "price", "currency",
                    "DATE'2025-01-06' AS updated_at")
    trades = [
        (D(2025, 1, 2), "Alpha", 10.0, "USD", 10, "growth"),
        (D(2025, 1, 3), "Alpha", 20.0, "USD", -2, "growth"),
        (D(2025, 1, 4), "Alpha", 15.0, "USD", 2, "growth"),
        (D(2025, 1, 2), "Beta", 5000.0, "KRW", 5, "korea"),
        (D(2025, 1, 2), "Fund", 1000.0, "NOK", 999999, "growth"),
        (D(2025, 1, 3), "Fund", 1500.0, "NOK", 999999, "pension"),
        (D(2025, 1, 2), "Closed", 90.0, "NOK", 4, "income"),
        (D(2025, 1, 3), "Closed", 100.0, "NOK", -4, "income"),
        (D(2025, 1, 2), "Euro", 10.0, "EUR", 3, "income"),
    ]
    ledger = spark.createDataFrame(
        trades, "date date, asset_name string, price double, currency string, amounts bigint, "
                "strategy_name string") \
        .selectExpr("date", "asset_name", "CAST(NULL AS string) AS asset_id", "price", "currency",
                    "amounts", "strategy_name", "CAST(NULL AS string) AS strategy_details",
                    "CAST(NULL AS bigint) AS version")
    fact = portfolio.position_status(ledger, fx, instruments)
    inst_nok = portfolio.instruments_in_nok(instruments, fx)
    by_inst = portfolio.status_by_instrument(fact, inst_nok)
    return dict(fx=fx, instruments=instruments, ledger=ledger, fact=fact, inst_nok=inst_nok,
                by_inst=by_inst, by_strat=portfolio.status_by_strategy(fact),
                by_group=portfolio.status_by_asset_group(by_inst))


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _approx(value, expected):
    if expected is None:
        return value is None
    return value is not None and value == pytest.approx(expected, abs=0.005)


def test_instrument_prices_at_latest_rate(book):
    prices = {r["asset_name"]: r["price"] for r in book["inst_nok"].collect()}
    assert prices == {"Alpha": 240.0, "Beta": 50.0, "Fund": 3000.0, "Closed": 100.0, "Euro": None}


def test_trade_prices_at_trade_date(book):
    got = sorted((r["date"].day, r["asset_name"], r["price"]) for r in
                 portfolio.transactions_in_nok(book["ledger"], book["fx"]).collect())
    assert (2, "Alpha", 100.0) in got and (3, "Alpha", 220.0) in got
    assert (4, "Alpha", None) in got and (2, "Beta", 40.0) in got and (2, "Euro", None) in got


EXPECTED_BY_INSTRUMENT = {
    "Alpha": (10, 560, 2400, 1840, 328.57, 56),
    "Beta": (5, 200, 250, 50, 25, 40),
    "Fund": (999999, 2500, 3000, 500, 20, None),
    "Closed": (0, -40, 0, 40, None, None),
    "Euro": (3, None, None, None, None, None),
}


def test_status_by_instrument(book):
    rows = _rows(book["by_inst"], "asset_name")
    assert set(rows) == set(EXPECTED_BY_INSTRUMENT)
    for name, (units, cost, bal, profit, pct, avg) in EXPECTED_BY_INSTRUMENT.items():
        r = rows[name]
        assert r["purchase_amounts"] == units
        for col, want in (("purchase_sum", cost), ("balance", bal), ("profit", profit),
                          ("profit_percentage", pct), ("average_purchase_price", avg)):
            assert _approx(r[col], want), (name, col, r[col], want)


EXPECTED_BY_STRATEGY = {
    "growth": (999999, 1560, 5400, 3840, 246.15, None),
    "korea": (5, 200, 250, 50, 25, 200),
    "pension": (999999, 1500, 3000, 1500, 100, None),
    "income": (3, -40, 0, 40, None, 0),
}


def test_status_by_strategy_weights_cost_by_units(book):
    rows = _rows(book["by_strat"], "strategy_name")
    assert set(rows) == set(EXPECTED_BY_STRATEGY)
    for name, (units, cost, bal, profit, pct, avg) in EXPECTED_BY_STRATEGY.items():
        r = rows[name]
        assert r["purchase_amounts"] == units
        for col, want in (("purchase_sum", cost), ("balance", bal), ("profit", profit),
                          ("profit_percentage", pct), ("average_purchase_price", avg)):
            assert _approx(r[col], want), (name, col, r[col], want)


def test_status_by_asset_group_shares(book):
    rows = _rows(book["by_group"], "asset_main_group")
    want = {"stock": (760, 2650, 46.90, 1890, 248.68), "fund": (2500, 3000, 53.10, 500, 20),
            "bond": (-40, 0, 0, 40, None)}
    assert set(rows) == set(want)
    for g, (cost, bal, share, profit, pct) in want.items():
        r = rows[g]
        for col, v in (("purchase_sum", cost), ("balance", bal), ("balance_percentage", share),
                       ("profit", profit), ("profit_percentage", pct)):
            assert _approx(r[col], v), (g, col, r[col], v)
    assert sum(r["balance_percentage"] for r in rows.values()) == pytest.approx(100.0)


def test_lump_sum_counted_once_by_instrument_fails_reconciliation(book):
    out = portfolio.balance_consistency(book["by_inst"], book["by_group"], book["by_strat"])
    assert [r["error_message"] for r in out.collect()] == ["Sum mismatch between balance views"]


def test_reconciliation_passes_without_the_second_lump_position(spark, book):
    ledger = book["ledger"].where("strategy_name <> 'pension'")
    fact = portfolio.position_status(ledger, book["fx"], book["instruments"])
    by_inst = portfolio.status_by_instrument(fact, book["inst_nok"])
    out = portfolio.balance_consistency(by_inst, portfolio.status_by_asset_group(by_inst),
                                        portfolio.status_by_strategy(fact))
    assert out.count() == 0


def test_filled_rates_keep_weekend_cost(book):
    pos = portfolio.positions_with_filled_rates(book["ledger"], book["fx"], book["instruments"])
    alpha = [r for r in pos.collect() if r["asset_name"] == "Alpha"][0]
    assert alpha["purchase_sum"] == pytest.approx(890.0)


def test_closed_and_lump_reports(book):
    pos = portfolio.positions(book["ledger"], book["fx"], book["instruments"])
    closed = reports.closed_positions(pos).collect()
    assert [(r["asset_name"], r["realized_profit"]) for r in closed] == [("Closed", 40.0)]
    lumps = {(r["strategy_name"], r["profit"]) for r in reports.lump_sum_positions(book["fact"]).collect()}
    assert lumps == {("growth", 2000.0), ("pension", 1500.0)}


def test_negative_status_and_data_tests(spark, book):
    fact = book["fact"]
    assert checks.negative_status_check(fact).count() == 0
    strategies = spark.createDataFrame([("growth",), ("korea",), ("pension",), ("income",)], "name string")
    agree = portfolio.balance_consistency(book["by_inst"], book["by_group"], book["by_strat"])
    results = {r["test"]: r["failures"] for r in checks.data_test_results(
        book["ledger"], book["fx"], book["instruments"], strategies, fact, agree).collect()}
    assert len(results) == 16
    assert results["balance_views_agree"] == 1
    assert results["ledger_asset_name_exists"] == 0 and results["ledger_strategy_exists"] == 0


def test_currency_effect_splits_profit(book):
    rows = {(r["asset_name"], r["strategy_name"]): r for r in
            reports.currency_effect(book["ledger"], book["fx"], book["fact"]).collect()}
    alpha = rows[("Alpha", "growth")]
    # Rates were 10 and 11 NOK/USD, the weekend trade takes the 11 of the day before, today it is 12:
    # 10*10*10 - 2*20*11 + 2*15*11 = 890 was paid, 10*10*12 - 2*20*12 + 2*15*12 = 1080 at today's rate.
    assert alpha["purchase_sum"] == pytest.approx(890.0)
    assert alpha["cost_at_latest_rate"] == pytest.approx(1080.0)
    assert alpha["currency_effect"] == pytest.approx(190.0)
    assert alpha["price_effect"] == pytest.approx(1320.0)
    beta = rows[("Beta", "korea")]
    assert (beta["price_effect"], beta["currency_effect"]) == (pytest.approx(0.0), pytest.approx(50.0))
    fund = rows[("Fund", "growth")]
    assert (fund["price_effect"], fund["currency_effect"]) == (pytest.approx(2000.0), pytest.approx(0.0))
    for r in rows.values():
        if r["balance"] is not None and r["purchase_sum"] is not None:
            assert r["price_effect"] + r["currency_effect"] == pytest.approx(r["balance"] - r["purchase_sum"])
