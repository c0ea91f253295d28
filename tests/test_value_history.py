"""Daily portfolio value against a day-by-day brute force on a small made-up book."""

from __future__ import annotations

import datetime as dt

import pytest

from fjordfolio.operators import reports

D = dt.date


def test_value_history_matches_day_by_day_valuation(spark):
    # Made-up trades, closes (with a correction and a NULL close), rates with a gap,
    # an instrument in a currency without a NOK rate, and a lump sum, which has no units.
    ledger = spark.createDataFrame([
        (D(2025, 1, 1), "A", "SA", 10.0, "USD", 10, "s", None, None),
        (D(2025, 1, 4), "A", "SA", 12.0, "USD", -4, "s", None, None),
        (D(2025, 1, 2), "B", "SB", 100.0, "NOK", 3, "s", None, None),
        (D(2025, 1, 3), "C", "SC", 5.0, "EUR", 2, "s", None, None),
        (D(2025, 1, 3), "L", "SL", 999.0, "NOK", 999999, "s", None, None),
    ], "date date, asset_name string, asset_id string, price double, currency string, "
       "amounts bigint, strategy_name string, strategy_details string, version bigint")
    closes = spark.createDataFrame([
        ("SA", D(2025, 1, 1), 11.0), ("SA", D(2025, 1, 3), 13.0), ("SA", D(2025, 1, 3), 13.5),
        ("SB", D(2025, 1, 2), 101.0), ("SB", D(2025, 1, 5), None), ("SC", D(2025, 1, 4), 6.0),
        ("SL", D(2025, 1, 4), 1.0),
    ], "symbol string, date date, close double")
    fx = spark.createDataFrame([(D(2025, 1, 1), 10.0, 100.0), (D(2025, 1, 3), 11.0, 110.0)],
                               "date date, usdnok double, nokkrw double")
    instruments = spark.createDataFrame([
        ("A", "SA", "USD", D(2025, 1, 1), 11.0), ("B", "SB", "NOK", D(2025, 1, 1), 101.0),
        ("C", "SC", "EUR", D(2025, 1, 1), 6.0), ("L", "SL", "NOK", D(2025, 1, 1), 999.0),
    ], "asset_name string, asset_id string, currency string, updated_at date, price double")
    got = {r["date"]: (r["value_nok"], r["unconverted_local_value"]) for r in
           reports.portfolio_value_history(ledger, closes, fx, instruments).collect()}

    trades = [(D(2025, 1, 1), "SA", 10), (D(2025, 1, 4), "SA", -4), (D(2025, 1, 2), "SB", 3),
              (D(2025, 1, 3), "SC", 2)]
    day_close = {("SA", D(2025, 1, 1)): 11.0, ("SA", D(2025, 1, 3)): 13.5,
                 ("SB", D(2025, 1, 2)): 101.0, ("SC", D(2025, 1, 4)): 6.0}
    cur = {"SA": "USD", "SB": "NOK", "SC": "EUR"}
    rates = {D(2025, 1, 1): (10.0, 100.0), D(2025, 1, 3): (11.0, 110.0)}
    day = D(2025, 1, 1)
    # The history runs from the first to the last day with a trade or a non-NULL close.
    while day <= D(2025, 1, 4):
        nok, other = 0.0, 0.0
        for sym in cur:
            units = sum(u for d, s, u in trades if s == sym and d <= day)
            known = [d for (s, d) in day_close if s == sym and d <= day]
            if not known:
                continue
            local = units * day_close[(sym, max(known))]
            usdnok = rates[max(d for d in rates if d <= day)][0]
            if cur[sym] == "NOK":
                nok += local
            elif cur[sym] == "USD":
                nok += local * usdnok
            elif local != 0:
                other += local
        value, unconverted = got[day]
        assert value == pytest.approx(nok), day
        assert (unconverted or 0.0) == pytest.approx(other), day
        day += dt.timedelta(days=1)
    assert set(got) == {D(2025, 1, d) for d in range(1, 5)}


@pytest.fixture
def history(spark):
    """Value history by day of made-up trades, at 10 NOK a USD."""
    def run(trades, closes, instruments):
        ledger = spark.createDataFrame(trades, "date date, asset_name string, asset_id string, price double, "
                                               "currency string, amounts bigint")
        rows = reports.portfolio_value_history(
            ledger, spark.createDataFrame(closes, "symbol string, date date, close double"),
            spark.createDataFrame([(D(2025, 1, 1), 10.0, 100.0)], "date date, usdnok double, nokkrw double"),
            spark.createDataFrame(instruments, "asset_name string, asset_id string, currency string, "
                                               "updated_at date, price double")).collect()
        return {row["date"].day: row for row in rows}
    return run


def test_a_trade_without_ticker_counts_under_its_name(history):
    days = history([(D(2025, 1, 1), "A", "SA", 5.0, "USD", 2), (D(2025, 1, 2), "A", None, 5.0, "USD", 3),
                    (D(2025, 1, 2), "unlisted", None, 5.0, "USD", 7)],
                   [("SA", D(2025, 1, 1), 6.0)],
                   [("A", "SA", "USD", D(2025, 1, 1), 6.0), ("A", "SA", "USD", D(2024, 1, 1), 4.0)])
    assert {day: row["value_nok"] for day, row in days.items()} == {1: 2 * 6 * 10, 2: 5 * 6 * 10}


def test_lump_sums_are_worth_what_was_paid_until_their_value_is_recorded(history):
    days = history([(D(2025, 1, 1), "L", None, 100.0, "USD", 999999), (D(2025, 1, 2), "L", None, 50.0, "NOK", 999999),
                    (D(2025, 1, 4), "L", None, 7.0, "NOK", 999999), (D(2025, 1, 2), "E", None, 30.0, "EUR", 999999)],
                   [], [("L", None, "USD", D(2025, 1, 3), 120.0)])
    assert {day: row["lump_sum_nok"] for day, row in days.items()} == {1: 1000, 2: 1050, 3: 1200, 4: 1207}
    assert {day: row["unconverted_lump_sums"] for day, row in days.items()} == {1: None, 2: 30, 3: 30, 4: 30}
    assert not any(row["value_nok"] for row in days.values())
