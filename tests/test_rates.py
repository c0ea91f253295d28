"""Rate feed parsing and rate-table jobs, checked against a plain XML parser."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pytest

from fjordfolio.operators import fx
from fjordfolio.sources.schemas import FX_RATES, RATE_FEED
from fjordfolio.sources.tables import read_table
from frames import diff_rows

# A made-up feed document: an untimed day, a repeated currency, padded rates,
# a comment and a day that lacks KRW.
ODD_DOC = """<?xml version="1.0" encoding="UTF-8"?>
<gesmes:Envelope xmlns:gesmes="http://www.gesmes.example.org/2002-08-01" xmlns="http://rates.example.org/x">
  <gesmes:subject>Reference rates</gesmes:subject>
  <Cube>
    <!-- generated -->
    <Cube>
      <Cube currency='USD' rate='9.9'/>
    </Cube>
    <Cube time='2025-01-03'>
      <Cube currency='USD' rate='1.2500'/><Cube currency='NOK' rate=' 12.5 '/>
    </Cube>
    <Cube time='2025-01-02'>
      <Cube currency='USD' rate='2'/><Cube currency='NOK' rate='10'/>
      <Cube currency='KRW' rate='1000'/><Cube currency='USD' rate='1.25'/>
      <Cube currency='KRW' rate='1500'/>
    </Cube>
  </Cube>
</gesmes:Envelope>"""


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def plain_days(xml: str):
    """[(time or None, [(currency, rate)])] for the day elements of one document."""
    root = ET.fromstring(xml)
    outer = next(e for e in root if local(e.tag) == "Cube")
    days = []
    for d in outer:
        if not isinstance(d.tag, str) or local(d.tag) != "Cube":
            continue
        quotes = [(q.get("currency"), float(q.get("rate").strip())) for q in d
                  if isinstance(q.tag, str) and local(q.tag) == "Cube"]
        days.append((d.get("time"), quotes))
    return days


def plain_rates(quotes):
    last = {c: r for c, r in quotes}
    if not all(c in last for c in ("USD", "NOK", "KRW")):
        return None
    return (1 / last["USD"]) * last["NOK"], (1 / last["NOK"]) * last["KRW"]


@pytest.fixture(scope="module")
def feed(spark, data_root):
    stored = read_table(spark, str(data_root / "sf0.01"), "rate_feed")
    odd = spark.createDataFrame([(42, dt.datetime(2025, 1, 3, 18), "90d", ODD_DOC)], RATE_FEED)
    return stored.unionByName(odd)


@pytest.fixture(scope="module")
def docs(feed):
    return [(r["doc_id"], r["fetched_at"], r["kind"], plain_days(r["xml"])) for r in feed.collect()]


def test_parse_rate_feed_matches_plain_parser(feed, docs):
    want = []
    for doc_id, _, _, days in docs:
        timed = [d for d in days if d[0] is not None]
        for day_pos, (time, quotes) in enumerate(timed):
            for quote_pos, (cur, rate) in enumerate(quotes):
                want.append((float(doc_id), float(day_pos), ("ts-or-date", dt.date.fromisoformat(time)),
                             float(quote_pos), cur, rate))
    from frames import norm
    got = [tuple(norm(v) for v in r) for r in fx.parse_rate_feed(feed).collect()]
    assert diff_rows(got, want) is None


def test_cross_rates_and_first_complete_day(feed, docs):
    from frames import norm
    want, first = [], []
    for doc_id, fetched, kind, days in docs:
        timed = [d for d in days if d[0] is not None]
        found = False
        for day_pos, (time, quotes) in enumerate(timed):
            rates = plain_rates(quotes)
            if rates:
                day = ("ts-or-date", dt.date.fromisoformat(time))
                want.append((float(doc_id), float(day_pos), day, *rates))
                if not found:
                    first.append((float(doc_id), norm(fetched), kind, day, *rates))
                    found = True
    got = [tuple(norm(v) for v in r) for r in fx.cross_rates(feed).collect()]
    assert diff_rows(got, want) is None
    got_first = [tuple(norm(v) for v in r) for r in fx.first_complete_day(feed).collect()]
    assert diff_rows(got_first, first) is None


def test_odd_document_details(feed):
    rows = fx.cross_rates(feed.where("doc_id = 42")).collect()
    assert [(r["day_pos"], str(r["date"])) for r in rows] == [(1, "2025-01-02")]
    assert rows[0]["usdnok"] == pytest.approx(8.0) and rows[0]["nokkrw"] == pytest.approx(150.0)
    s = fx.rate_document_summary(feed.where("doc_id = 42")).first()
    assert (s["n_days"], s["n_untimed"], s["n_complete"], s["n_quotes"]) == (3, 1, 1, 8)
    assert (str(s["first_date"]), str(s["last_date"])) == ("2025-01-02", "2025-01-03")


def test_newest_fetch_wins_per_date(spark):
    def doc(doc_id, fetched, day, usd):
        body = (f"<Envelope><Cube><Cube time='{day}'><Cube currency='USD' rate='{usd}'/>"
                "<Cube currency='NOK' rate='10'/><Cube currency='KRW' rate='1000'/></Cube></Cube></Envelope>")
        return (doc_id, dt.datetime.fromisoformat(fetched), "daily", body)
    feed = spark.createDataFrame([doc(1, "2025-01-02 10:00", "2025-01-02", 2),
                                  doc(3, "2025-01-02 09:00", "2025-01-02", 4),
                                  doc(2, "2025-01-02 10:00", "2025-01-02", 5)], RATE_FEED)
    best = fx.newest_feed_rates(feed).first()
    assert (best["doc_id"], best["usdnok"]) == (2, pytest.approx(2.0))


def test_upsert_overwrites_all_rows_of_a_date_and_is_idempotent(spark):
    stored = spark.createDataFrame([(dt.date(2025, 1, 2), 1.0, 2.0), (dt.date(2025, 1, 2), 1.5, 2.5),
                                    (dt.date(2025, 1, 3), 3.0, 4.0)], FX_RATES)
    upd = spark.createDataFrame([(dt.date(2025, 1, 2), 9.0, 9.5), (dt.date(2025, 1, 6), 7.0, 7.5)],
                                FX_RATES)
    once = fx.upsert_rates(stored, upd)
    twice = fx.upsert_rates(once, upd)
    want = sorted([(dt.date(2025, 1, 2), 9.0, 9.5), (dt.date(2025, 1, 2), 9.0, 9.5),
                   (dt.date(2025, 1, 3), 3.0, 4.0), (dt.date(2025, 1, 6), 7.0, 7.5)])
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_forward_fill_has_no_gaps_and_carries_earlier_rates(spark, data_root):
    rates = read_table(spark, str(data_root / "odd"), "fx_rates")
    filled = fx.forward_fill_fx(rates)
    days = {r["date"] for r in filled.collect()}
    spine = {r["calendar_date"] for r in fx.fx_date_spine(rates).collect()}
    assert days == spine
    assert filled.where("usdnok IS NULL OR nokkrw IS NULL").count() == 0
    stored = {r["date"] for r in rates.collect()}
    sample = sorted(spine - stored)[:20]
    for r in filled.where(filled.date.isin(sample)).collect():
        prev = max(d for d in stored if d < r["date"])
        options = {(x["usdnok"], x["nokkrw"]) for x in rates.where(rates.date == prev).collect()}
        assert (r["usdnok"], r["nokkrw"]) in options


def test_trailing_history_bounds(spark, feed):
    kept = fx.trailing_rate_history(feed, "2026-12-31", 730)
    assert kept.where("date < DATE'2025-01-01'").count() == 0
    all_quotes = fx.parse_rate_feed(feed)
    assert kept.count() == all_quotes.where("date >= DATE'2025-01-01'").count()


def _plain_complete_days(docs):
    """(doc_id, fetched_at, kind, day_pos, date, usdnok, nokkrw) per complete timed day."""
    out = []
    for doc_id, fetched, kind, days in docs:
        timed = [d for d in days if d[0] is not None]
        for pos, (time, quotes) in enumerate(timed):
            rates = plain_rates(quotes)
            if rates:
                out.append((doc_id, fetched, kind, pos, dt.date.fromisoformat(time), *rates))
    return out


def _plain_newest(complete):
    best = {}
    for doc_id, fetched, _, pos, day, u, k in complete:
        rank = (fetched, doc_id, -pos)
        if day not in best or rank > best[day][0]:
            best[day] = (rank, u, k, doc_id)
    return {day: (u, k, doc_id) for day, (_, u, k, doc_id) in best.items()}


def test_newest_feed_rates_and_reconciliation(spark, feed, docs, data_root):
    newest = _plain_newest(_plain_complete_days(docs))
    got = {r["date"]: (r["usdnok"], r["nokkrw"], r["doc_id"]) for r in fx.newest_feed_rates(feed).collect()}
    assert set(got) == set(newest)
    for day, (u, k, doc_id) in newest.items():
        assert got[day][2] == doc_id
        assert got[day][0] == pytest.approx(u) and got[day][1] == pytest.approx(k)
    stored = read_table(spark, str(data_root / "sf0.01"), "fx_rates")
    rows = stored.collect()
    want = []
    for r in rows:
        f = newest.get(r["date"])
        if f is None:
            want.append((r["date"], "missing_in_feed"))
        elif abs(f[0] - r["usdnok"]) > 1e-9 * abs(f[0]) or abs(f[1] - r["nokkrw"]) > 1e-9 * abs(f[1]):
            want.append((r["date"], "differs"))
    stored_days = {r["date"] for r in rows}
    want += [(day, "missing_in_store") for day in newest if day not in stored_days]
    got_rows = [(r["date"], r["status"]) for r in fx.feed_vs_stored_rates(feed, stored).collect()]
    assert sorted(got_rows) == sorted(want)


def test_refresh_and_history_follow_the_rules(spark, data_root):
    from fjordfolio.plans import jobs
    import tempfile
    d = str(data_root / "sf0.01")
    feed = read_table(spark, d, "rate_feed")
    docs = [(r["doc_id"], r["fetched_at"], r["kind"], plain_days(r["xml"])) for r in feed.collect()]
    stored = [tuple(r) for r in read_table(spark, d, "fx_rates").collect()]
    # Daily refresh: each daily document's first complete day; latest fetch per date decides.
    firsts = {}
    for doc_id, fetched, kind, days in docs:
        if kind != "daily":
            continue
        for time, quotes in (x for x in days if x[0] is not None):
            rates = plain_rates(quotes)
            if rates:
                day = dt.date.fromisoformat(time)
                if day not in firsts or (fetched, doc_id) > firsts[day][0]:
                    firsts[day] = ((fetched, doc_id), rates)
                break
    want = [(day, *firsts[day][1]) if day in firsts else (day, u, k) for day, u, k in stored]
    want += [(day, *v[1]) for day, v in firsts.items() if day not in {s[0] for s in stored}]
    from frames import norm
    got = jobs.refresh_daily_rates(spark, d, out_dir=tempfile.mkdtemp(prefix="refresh-"))
    assert diff_rows([tuple(norm(v) for v in r) for r in got.collect()],
                     [tuple(norm(v) for v in r) for r in want]) is None
    # History load: complete days of 'hist' documents within 730 days of the fetch day.
    hist = [(day, u, k) for doc_id, fetched, kind, pos, day, u, k in _plain_complete_days(docs)
            if kind == "hist" and day >= fetched.date() - dt.timedelta(days=730)]
    table = tempfile.mkdtemp(prefix="history-") + "/fx_rates"
    loaded = jobs.load_rate_history(spark, d, table_dir=table)
    assert diff_rows([tuple(norm(v) for v in r) for r in loaded.collect()],
                     [tuple(norm(v) for v in r) for r in stored + hist]) is None


def test_impossible_day_does_not_stop_the_job(spark):
    # A made-up document whose second day carries an impossible date.
    body = ("<Envelope><Cube><Cube time='2025-01-02'><Cube currency='USD' rate='1'/>"
            "<Cube currency='NOK' rate='10'/><Cube currency='KRW' rate='1000'/></Cube>"
            "<Cube time='2025-13-40'><Cube currency='USD' rate='2'/></Cube></Cube></Envelope>")
    feed = spark.createDataFrame([(9, dt.datetime(2025, 1, 2, 16), "90d", body)], RATE_FEED)
    quotes = fx.parse_rate_feed(feed).orderBy("day_pos", "quote_pos").collect()
    assert [(q["day_pos"], q["date"]) for q in quotes][-1] == (1, None)
    s = fx.rate_document_summary(feed).first()
    assert (s["n_days"], s["n_complete"], str(s["last_date"])) == (2, 1, "2025-01-02")
    assert fx.first_complete_day(feed).first()["date"] == dt.date(2025, 1, 2)
