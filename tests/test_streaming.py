"""Streaming jobs: batches arriving over time, restarts, and duplicate deliveries."""

from __future__ import annotations

import tempfile
from pathlib import Path

from fjordfolio.operators import fx
from fjordfolio.sources.tables import read_table
from fjordfolio.streaming import jobs as streams
from frames import diff_frames


def _drop_files(df, folder: Path, n: int):
    """Write ``df`` as ``n`` separate Parquet files in ``folder`` (one delivery each)."""
    parts = df.repartition(n)
    parts.write.mode("overwrite").parquet(str(folder / "tmp"))
    for i, f in enumerate(sorted((folder / "tmp").glob("part-*.parquet"))):
        f.rename(folder / f"delivery-{i:03d}.parquet")


def test_rate_store_resumes_without_double_counting(spark, data_root):
    feed = read_table(spark, str(data_root / "sf0.01"), "rate_feed")
    work = Path(tempfile.mkdtemp(prefix="rate-stream-"))
    src = work / "in"
    src.mkdir()
    early, late = feed.where("doc_id % 2 = 0"), feed.where("doc_id % 2 = 1")
    _drop_files(early, src, 3)
    table, ckpt = str(work / "table"), str(work / "ckpt")
    streams.start_rate_store(spark, f"{src}/*.parquet", table, ckpt).awaitTermination()
    first = streams.read_rate_store(spark, table).count()
    assert first > 0
    # Late, out-of-order documents arrive after a stop; the job restarts from its checkpoint.
    more = work / "more"
    more.mkdir()
    _drop_files(late, more, 2)
    for f in more.glob("delivery-*.parquet"):
        f.rename(src / f"late-{f.name}")
    streams.start_rate_store(spark, f"{src}/*.parquet", table, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    streams.start_rate_store(spark, f"{src}/*.parquet", table, ckpt).awaitTermination()
    got = streams.read_rate_store(spark, table).toPandas()
    want = fx.newest_feed_rates(feed).select("date", "usdnok", "nokkrw", "doc_id").toPandas()
    assert diff_frames(got, want) is None


def test_streams_read_tables_of_one_file_and_of_many(spark, data_root):
    from fjordfolio.plans import queries as q
    source = data_root / "odd"
    work = Path(tempfile.mkdtemp(prefix="many-files-"))
    for name in ("ledger_export", "rate_feed"):
        read_table(spark, str(source), name).repartition(3).write.parquet(str(work / f"{name}.parquet"))
    for query in (q.stream_export_quarantine, q.stream_rate_documents):
        one, many = query(spark, str(source)).toPandas(), query(spark, str(work)).toPandas()
        assert len(one) > 0
        assert diff_frames(many, one) is None
