"""Approximate reports against exact brute-force answers, with odd rows."""

from __future__ import annotations

import math
import random

from fjordfolio.operators import portfolio, reports
from fjordfolio.sources.tables import read_table


def test_distinct_instruments_within_error(spark, data_root):
    led = read_table(spark, str(data_root / "odd"), "ledger")
    got = {r["strategy_name"]: (r["n_instruments"], r["n_trades"]) for r in
           reports.approx_distinct_instruments_by_strategy(led).collect()}
    rows = led.select("strategy_name", "asset_name").collect()
    exact, trades = {}, {}
    for r in rows:
        trades[r[0]] = trades.get(r[0], 0) + 1
        if r[1] is not None:
            exact.setdefault(r[0], set()).add(r[1])
    assert set(got) == set(trades)
    for k, (n, t) in got.items():
        truth = len(exact.get(k, ()))
        assert t == trades[k]
        if truth < 100:
            assert n == truth
        else:
            assert abs(n - truth) <= 0.05 * truth


def test_distinct_estimate_on_a_large_group(spark):
    rng = random.Random(7)
    # Made-up ledger rows: one strategy with many instruments, one with a few.
    rows = [("wide", f"inst-{rng.randrange(20000)}") for _ in range(60000)] + \
           [("narrow", f"n-{i % 7}") for i in range(500)] + [("narrow", None)]
    df = spark.createDataFrame(rows, "strategy_name string, asset_name string")
    got = {r["strategy_name"]: r["n_instruments"] for r in
           reports.approx_distinct_instruments_by_strategy(df).collect()}
    truth = len({a for s, a in rows if s == "wide"})
    assert abs(got["wide"] - truth) <= 0.05 * truth
    assert got["narrow"] == 7


def test_price_quantiles_rank_error(spark, data_root):
    d = str(data_root / "sf0.01")
    trades = portfolio.transactions_in_nok(read_table(spark, d, "ledger"), read_table(spark, d, "fx_rates"))
    got = reports.approx_trade_price_quantiles(trades).collect()
    groups = {}
    for r in trades.where("asset_name IS NOT NULL AND price IS NOT NULL AND amounts <> 999999") \
            .select("asset_name", "price").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert {r["asset_name"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["asset_name"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            assert r[col] in values
            lo = values.index(r[col]) + 1
            hi = n - values[::-1].index(r[col])
            assert lo - slack <= target <= hi + slack, (r["asset_name"], col)


def test_lower_median_matches_sorting(spark):
    rng = random.Random(3)
    # Made-up prices with repeats, a hot group and a single-row group.
    rows = [("hot", "NOK", float(rng.choice([1, 2, 2, 3, 50, 7, 7]))) for _ in range(999)]
    rows += [("one", "USD", 4.5), ("pair", "KRW", 9.0), ("pair", "KRW", 1.0)]
    df = spark.createDataFrame(rows, "asset_name string, currency string, price double")
    got = {r["asset_name"]: r["median"] for r in
           reports.lower_median(df, ["asset_name", "currency"], "price").collect()}
    for name in ("hot", "one", "pair"):
        values = sorted(p for a, _, p in rows if a == name)
        assert got[name] == values[math.ceil(len(values) / 2) - 1]


def test_lower_median_spreads_over_buckets_and_signs(spark):
    rng = random.Random(11)
    # Made-up values: many distinct values in one group, negatives, zero and near-equal values.
    rows = [("wide", "X", rng.uniform(0.01, 5000.0)) for _ in range(4000)]
    rows += [("signs", "Y", v) for v in (-5.0, -0.5, 0.0, 0.0, 1e-9, 3.0, 1.0000001, 1.0)]
    rows += [("close", "Z", 100.0 + i * 1e-9) for i in range(11)]
    df = spark.createDataFrame(rows, "asset_name string, currency string, price double")
    got = {r["asset_name"]: r["median"] for r in
           reports.lower_median(df, ["asset_name", "currency"], "price").collect()}
    for name in ("wide", "signs", "close"):
        values = sorted(p for a, _, p in rows if a == name)
        assert got[name] == values[math.ceil(len(values) / 2) - 1]
