"""Exchange-rate operators over the stored daily rate table and the rate feed.

The stored table holds one row per business day (a few days repeat).  Its
size is bounded by the calendar, not by the ledger, so calendar-shaped work
here (spines, forward fills, as-of maps) runs as small, bounded jobs that the
ledger-sized jobs then join with a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.functions import utc_date
from fjordfolio.sources.rate_feed import (complete_day_rates, day_cross_rates, is_complete,
                                          with_days)


# ---------------------------------------------------------------- stored rates

def latest_fx(fx: DataFrame) -> DataFrame:
    """Rows of the most recent stored date; repeats and differing values kept."""
    newest = fx.agg(F.max("date")).scalar()
    return fx.where(F.col("date") == newest).select("date", "usdnok", "nokkrw")


def fx_date_spine(fx: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last stored rate date, once each."""
    bounds = fx.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("calendar_date")))


def forward_fill_fx(fx: DataFrame) -> DataFrame:
    """Gap-free daily rates ordered by date.

    A day with stored rows keeps each of them; a day without takes the rates
    of the latest earlier stored date.  The running window is global, but its
    input is the calendar of the rate span (bounded by days, not by any
    growing table), so it is one small task.
    """
    days = fx_date_spine(fx).withColumnRenamed("calendar_date", "date")
    joined = days.join(fx, "date", "left")
    # Rates break ties within a date so the carried row is the same on every run.
    running = (Window.orderBy("date", "usdnok", "nokkrw")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.select(
        "date",
        F.last("usdnok", ignorenulls=True).over(running).alias("usdnok"),
        F.last("nokkrw", ignorenulls=True).over(running).alias("nokkrw"))
        .orderBy("date"))


def rate_coverage_gaps(fx: DataFrame) -> DataFrame:
    """Monday-to-Friday days inside the stored span that have no stored rate."""
    days = fx_date_spine(fx).withColumnRenamed("calendar_date", "date")
    weekday = (F.weekday("date") + 1).cast("int")
    stored = fx.select("date").where(F.col("date").isNotNull()).distinct()
    return (days.withColumn("weekday", weekday)
            .where(F.col("weekday") <= 5)
            .join(stored, "date", "left_anti")
            .select("date", "weekday"))


def fx_monthly_average(fx: DataFrame) -> DataFrame:
    """Monthly means of both rates over the stored rows (repeats count), with range."""
    return (fx.where(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.avg("usdnok").alias("avg_usdnok"), F.avg("nokkrw").alias("avg_nokkrw"),
                 F.min("usdnok").alias("min_usdnok"), F.max("usdnok").alias("max_usdnok"),
                 F.count(F.lit(1)).alias("n_rows")))


def rate_date_map(fx: DataFrame) -> DataFrame:
    """``(date, rate_date)``: for every day, the latest stored rate date on or before it.

    Covers the calendar from the first stored date to the last; later days map
    to the last stored date through ``with_rate_date``.  Bounded by the rate
    span in days.
    """
    stored = fx.select("date").where(F.col("date").isNotNull()).distinct() \
        .withColumn("stored", F.lit(True))
    days = fx_date_spine(fx).withColumnRenamed("calendar_date", "date")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(stored, "date", "left")
            .select("date", F.max(F.when(F.col("stored"), F.col("date"))).over(running)
                    .alias("rate_date")))


def with_rate_date(df: DataFrame, fx: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``rate_date``: the greatest stored rate date on or before ``date_col``.

    An as-of join without a range join: the calendar map from ``rate_date_map``
    is small and bounded, so it is broadcast after a size check and the big
    side is joined on plain date equality without being shuffled.  Days after
    the last stored date take that date; days before the first take NULL.
    """
    mapping = rate_date_map(fx).withColumnRenamed("date", "_asof_day")
    last_stored = fx.agg(F.max("date")).scalar()
    joined = df.join(mapping, F.col(date_col) == F.col("_asof_day"), "left")
    rate_date = F.coalesce(F.col("rate_date"),
                           F.when(F.col(date_col) > last_stored, last_stored))
    return joined.withColumn("rate_date", rate_date).drop("_asof_day")


# ---------------------------------------------------------------- rate feed

def parse_rate_feed(feed: DataFrame) -> DataFrame:
    """One row per quote per timed day of each document, in document order.

    ``day_pos`` counts only day elements that carry a time; ``quote_pos`` is
    the position within the day.  Parsing and flattening stay within each
    document's row: two ``posexplode`` calls, no shuffle.
    """
    days = with_days(feed).select("doc_id", F.posexplode("days").alias("day_pos", "day"))
    return (days.select("doc_id", F.col("day_pos").cast("int").alias("day_pos"),
                        F.try_to_date(F.col("day.time")).alias("date"),
                        F.posexplode("day.quotes").alias("quote_pos", "quote"))
            .select("doc_id", "day_pos", "date", F.col("quote_pos").cast("int").alias("quote_pos"),
                    F.col("quote.currency").alias("currency"), F.col("quote.rate").alias("rate")))


def trailing_rate_history(feed: DataFrame, as_of: str, days: int = 730) -> DataFrame:
    """Quotes of timed days dated on or after ``as_of - days``; no upper bound."""
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    return (parse_rate_feed(feed).where(F.col("date") >= since)
            .select("doc_id", "day_pos", "quote_pos", "date", "currency", "rate"))


def cross_rates(feed: DataFrame) -> DataFrame:
    """NOK per USD and KRW per NOK for each complete timed day of each document.

    The last quote of a repeated currency wins.  Computed with array functions
    on each document's parsed days, so no shuffle or pivot is needed.
    """
    days = with_days(feed).select("doc_id", F.posexplode("days").alias("day_pos", "day"))
    usdnok, nokkrw = day_cross_rates(F.col("day"))
    return (days.where(is_complete(F.col("day")))
            .select("doc_id", F.col("day_pos").cast("int").alias("day_pos"),
                    F.try_to_date(F.col("day.time")).alias("date"),
                    usdnok.alias("usdnok"), nokkrw.alias("nokkrw")))


def complete_days(feed: DataFrame) -> DataFrame:
    """``(doc_id, fetched_at, kind, day_pos, date, usdnok, nokkrw)`` per complete day."""
    days = with_days(feed).select("doc_id", "fetched_at", "kind",
                                  F.posexplode("days").alias("day_pos", "day"))
    rates = complete_day_rates(F.col("day"))
    return (days.where(is_complete(F.col("day")))
            .select("doc_id", "fetched_at", "kind", F.col("day_pos").cast("int").alias("day_pos"),
                    rates["date"].alias("date"), rates["usdnok"].alias("usdnok"),
                    rates["nokkrw"].alias("nokkrw")))


def first_complete_day(feed: DataFrame) -> DataFrame:
    """Each document's first complete day in document order, with its cross rates.

    Picked inside the row with ``filter`` and ``element_at``; documents with no
    complete day give no row.
    """
    docs = with_days(feed)
    first = F.try_element_at(F.filter("days", is_complete), F.lit(1))
    picked = docs.select("doc_id", "fetched_at", "kind", first.alias("day"))
    rates = complete_day_rates(F.col("day"))
    return (picked.where(F.col("day").isNotNull())
            .select("doc_id", "fetched_at", "kind", rates["date"].alias("date"),
                    rates["usdnok"].alias("usdnok"), rates["nokkrw"].alias("nokkrw")))


def rate_document_summary(feed: DataFrame) -> DataFrame:
    """Per document: day elements, untimed days, complete days, date range, quotes."""
    docs = with_days(feed)
    dates = F.transform("days", lambda d: F.try_to_date(d["time"]))
    return docs.select(
        "doc_id", "kind", "fetched_at",
        F.size("all_days").cast("bigint").alias("n_days"),
        (F.size("all_days") - F.size("days")).cast("bigint").alias("n_untimed"),
        F.size(F.filter("days", is_complete)).cast("bigint").alias("n_complete"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
        F.aggregate("all_days", F.lit(0).cast("bigint"),
                    lambda acc, d: acc + F.size(d["quotes"])).alias("n_quotes"),
    )


def newest_feed_rates(feed: DataFrame) -> DataFrame:
    """Per date: rates from the latest-fetched document where the date is complete.

    Ties on fetch time go to the larger doc_id; within that document the first
    complete occurrence of the date wins.  One aggregation keyed by date, so
    its state and output are bounded by the calendar.
    """
    days = complete_days(feed)
    best = F.max(F.struct(F.col("fetched_at"), F.col("doc_id"), (-F.col("day_pos")).alias("neg_pos"),
                          F.col("usdnok"), F.col("nokkrw"))).alias("best")
    return (days.where(F.col("date").isNotNull()).groupBy("date").agg(best)
            .select("date", "best.usdnok", "best.nokkrw", "best.doc_id"))


def upsert_rates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply one update per date: overwrite both rates on every stored row of that
    date, insert a row for dates not stored.  ``updates`` must have one row per date.
    Idempotent: applying the same updates again changes nothing.
    """
    upd = updates.select("date", F.col("usdnok").alias("_u"), F.col("nokkrw").alias("_k"),
                         F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    kept = (stored.join(upd, "date", "left")
            .select("date",
                    F.when(hit, F.col("_u")).otherwise(F.col("usdnok")).alias("usdnok"),
                    F.when(hit, F.col("_k")).otherwise(F.col("nokkrw")).alias("nokkrw")))
    inserted = upd.join(stored.select("date").where(F.col("date").isNotNull()).distinct(),
                        "date", "left_anti").select("date", F.col("_u").alias("usdnok"),
                                                    F.col("_k").alias("nokkrw"))
    return kept.unionByName(inserted)


def daily_rate_updates(feed: DataFrame) -> DataFrame:
    """Per date reached by a daily document's first complete day, the rates of the
    document fetched last (ties: larger doc_id)."""
    firsts = first_complete_day(feed.where(F.col("kind") == "daily"))
    best = F.max(F.struct("fetched_at", "doc_id", "usdnok", "nokkrw")).alias("best")
    return (firsts.where(F.col("date").isNotNull()).groupBy("date").agg(best)
            .select("date", "best.usdnok", "best.nokkrw"))


def history_rows(feed: DataFrame, days: int = 730) -> DataFrame:
    """Complete days of history documents dated on or after the fetch day minus
    ``days`` (UTC), one row each, no deduplication across documents."""
    hist = complete_days(feed.where(F.col("kind") == "hist"))
    since = F.date_sub(utc_date("fetched_at"), days)
    return hist.where(F.col("date") >= since).select("date", "usdnok", "nokkrw")


def feed_vs_stored_rates(feed: DataFrame, fx: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Stored rows missing from the feed or disagreeing with it, and feed dates not stored."""
    f = newest_feed_rates(feed).select("date", F.col("usdnok").alias("feed_usdnok"),
                                       F.col("nokkrw").alias("feed_nokkrw"),
                                       F.lit(True).alias("_in_feed"))
    s = fx.select("date", F.col("usdnok").alias("stored_usdnok"),
                  F.col("nokkrw").alias("stored_nokkrw"), F.lit(True).alias("_in_store"))

    def differs(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) > F.lit(rel_tol) * F.abs(F.col(a))

    both = f.join(s, "date", "full_outer")
    status = (F.when(F.col("_in_feed").isNull(), F.lit("missing_in_feed"))
              .when(F.col("_in_store").isNull(), F.lit("missing_in_store"))
              .when(differs("feed_usdnok", "stored_usdnok")
                    | differs("feed_nokkrw", "stored_nokkrw"), F.lit("differs")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("date", "status", "feed_usdnok", "feed_nokkrw",
                    "stored_usdnok", "stored_nokkrw"))
