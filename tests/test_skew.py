"""Whole results when one instrument holds a third of all trades."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from fjordfolio.operators import checks, portfolio, reports
from fjordfolio.sources.schemas import FX_RATES, INSTRUMENTS, LEDGER, STRATEGIES


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    base = dt.date(2024, 1, 1)
    rows = []
    # Made-up trades: one hot position takes a third of the rows; the rest spread out,
    # with NULL names, NULL notes, repeated rows and prices in several currencies.
    for i in range(9000):
        day = base + dt.timedelta(days=rng.randrange(300))
        if i % 3 == 0:
            name, strat, note, cur = "HOT", "core", None, "USD"
        else:
            name = rng.choice([f"inst-{rng.randrange(400)}", None])
            strat, note = rng.choice(["core", "value", "dca"]), rng.choice([None, "n1", "n2"])
            cur = rng.choice(["NOK", "USD", "KRW", "EUR"])
        units = rng.choice([rng.randrange(-20, 40), 999999]) if i % 97 == 0 else rng.randrange(-20, 40)
        rows.append((day, name, None, round(rng.uniform(1, 500), 2), cur, units, strat, note, None))
    rows += rows[:50]
    ledger = spark.createDataFrame(rows, LEDGER).repartition(7)
    fx = spark.createDataFrame([(base + dt.timedelta(days=d), 10.0 + d / 100, 100.0 + d / 10)
                                for d in range(0, 300, 1) if (base + dt.timedelta(days=d)).weekday() < 5],
                               FX_RATES)
    inst = spark.createDataFrame([("HOT", "H1", "stock", None, None, None, None, 50.0, "USD",
                                   base)] + [(f"inst-{k}", f"I{k}", "fund", None, None, None, None,
                                              float(k), "NOK", base) for k in range(0, 400, 2)],
                                 INSTRUMENTS)
    return rows, ledger, fx, inst


def test_positions_keep_every_trade(skewed):
    rows, ledger, fx, inst = skewed
    rates = {r[0]: (r[1], r[2]) for r in fx.collect()}
    want = defaultdict(lambda: [False, 0, None])
    for day, name, _, price, cur, units, strat, note, _ in rows:
        key = (name, strat, note)
        g = want[key]
        g[0] |= units == 999999
        g[1] += units
        rate = rates.get(day)
        nok = price if cur == "NOK" else (price * rate[0] if cur == "USD" and rate else
                                          (price / rate[1] if cur == "KRW" and rate else None))
        if nok is not None:
            line = nok if units == 999999 else nok * units
            g[2] = line if g[2] is None else g[2] + line
    got = {(r["asset_name"], r["strategy_name"], r["strategy_details"]): r
           for r in portfolio.positions(ledger, fx, inst).collect()}
    assert set(got) == set(want)
    for key, (lump, units, cost) in want.items():
        r = got[key]
        assert r["purchase_amounts"] == (999999 if lump else units)
        assert (r["purchase_sum"] is None) == (cost is None)
        if cost is not None:
            assert r["purchase_sum"] == pytest.approx(cost, rel=1e-9)


def test_hot_position_timeline_and_median(skewed):
    rows, ledger, _, _ = skewed
    timeline = reports.holdings_timeline(ledger).where("asset_name = 'HOT'").orderBy("date").collect()
    hot = sorted((d, u) for d, n, _, _, _, u, s, _, _ in rows if n == "HOT" and u != 999999)
    running, by_day = 0, {}
    for d, u in hot:
        running += u
        by_day[d] = running
    assert [(r["date"], r["units_held"]) for r in timeline] == sorted(by_day.items())
    med = reports.lower_median(ledger.where("asset_name = 'HOT'"), ["asset_name", "currency"],
                               "price").first()["median"]
    prices = sorted(p for _, n, _, p, *_ in rows if n == "HOT")
    assert med == prices[math.ceil(len(prices) / 2) - 1]


def test_orphan_check_counts_every_hot_row(spark, skewed):
    rows, ledger, _, inst = skewed
    strategies = spark.createDataFrame([("core",), ("value",)], STRATEGIES)
    orphans = checks.ledger_orphan_references(ledger, inst, strategies)
    want = sum(1 for r in rows if r[6] == "dca")
    assert orphans.where("column = 'strategy_name'").count() == want
    names = {r["asset_name"] for r in inst.collect()}
    assert orphans.where("column = 'asset_name'").count() == sum(
        1 for r in rows if r[1] is not None and r[1] not in names)
