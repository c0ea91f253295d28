"""Yearly returns and holding periods worked by hand and searched in fine steps."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest

from fjordfolio.operators.repairs import near_repeat_trades, orphan_name_suggestions
from fjordfolio.sources.schemas import SCHEMAS

TODAY = dt.date(2024, 12, 30)


def ledger(spark, *trades):
    """Trades of (name, days before today, price, currency, units)."""
    rows = [(TODAY - dt.timedelta(days=days), name, None, float(price), currency, units, "s", None, 1)
            for name, days, price, currency, units in trades]
    return spark.createDataFrame(rows, SCHEMAS["ledger"])


def instruments(spark, *listed):
    rows = [(name, ticker, "stock", None, None, None, None, float(price), currency, day)
            for name, ticker, price, currency, day in listed]
    return spark.createDataFrame(rows, SCHEMAS["instruments"])


@pytest.fixture(scope="module")
def rates(spark):
    days = [(TODAY - dt.timedelta(days=k), 10.0, 100.0) for k in range(1500)]
    return spark.createDataFrame(days, SCHEMAS["fx_rates"])


def test_names_and_near_repeats_worked_by_hand(spark):
    trades = ledger(spark, ("equinor-asa ", 9, 100, "NOK", 5), ("EQUINOR ASA", 8, 100.9, "NOK", 5), (" equinor asa", 5, 101, "NOK", 5),
                    ("삼성 전자", 3, 10, "KRW", 1), ("삼성전자", 3, 10, "KRW", 1), ("!!", 1, 1, "NOK", 1), ("Ærlig Øl", 1, 1, "NOK", 1))
    listed = instruments(spark, ("Equinor ASA", "E", 1, "NOK", TODAY), ("Equinor, ASA", "E", 1, "NOK", TODAY),
                         ("삼성전자", "S", 1, "KRW", TODAY), ("??", "x", 1, "NOK", TODAY), ("ærlig øl", "o", 1, "NOK", TODAY))
    strategies = spark.createDataFrame([("S",), (None,)], "name string")
    rows = {(r["column"], r["value"], r["suggestion"], r["n_trades"]) for r in orphan_name_suggestions(trades, listed, strategies).collect()}
    equinor = {("asset_name", name, other, 1) for name in ("equinor-asa ", "EQUINOR ASA", " equinor asa") for other in ("Equinor ASA", "Equinor, ASA")}
    assert rows == equinor | {("asset_name", "삼성 전자", "삼성전자", 1), ("asset_name", "!!", None, 1),
                              ("asset_name", "Ærlig Øl", "ærlig øl", 1), ("strategy_name", "s", "S", 7)}
    near = near_repeat_trades(trades).collect()
    assert [(r["asset_name_1"], r["asset_name_2"], r["n_1"], r["n_2"]) for r in near] == [("EQUINOR ASA", " equinor asa", 1, 1)]
    same_day = near_repeat_trades(trades.replace("equinor-asa ", "equinor asa"), days=0, percent=0)
    assert same_day.count() == 0
