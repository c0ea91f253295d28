"""Publishing jobs: report build, ledger loads with resume, rate loads."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from fjordfolio.plans import jobs
from fjordfolio.plans import queries as q
from fjordfolio.sources.schemas import SCHEMAS
from fjordfolio.sources.tables import read_table
from frames import diff_frames


def test_build_publishes_fact_reports_and_test_results(spark, data_root):
    d = str(data_root / "sf0.001")
    out = tempfile.mkdtemp(prefix="reports-")
    fact = jobs.build_portfolio_reports(spark, d, out_dir=out)
    assert diff_frames(fact.toPandas(), q.position_status(spark, d).toPandas()) is None
    for view in ("position_status", "status_by_instrument", "status_by_strategy", "status_by_asset_group"):
        assert spark.table(view).count() > 0
    results = spark.read.parquet(f"{out}/data_test_results")
    assert results.count() == 16


def test_apply_all_exports_resumes(spark, data_root):
    d = str(data_root / "sf0.001")
    full = jobs.apply_all_exports(spark, d, state_dir=tempfile.mkdtemp(prefix="apply-full-"))
    state = tempfile.mkdtemp(prefix="apply-cut-")
    export = read_table(spark, d, "ledger_export")
    first_id = export.agg({"exported_at": "min"}).collect()[0][0]
    only_first = export.where(export.exported_at == first_id)
    # Simulate a stop after the first export by running over that export alone.
    cut = Path(tempfile.mkdtemp(prefix="apply-src-"))
    only_first.write.parquet(str(cut / "ledger_export.parquet"))
    read_table(spark, d, "ledger").write.parquet(str(cut / "ledger.parquet"))
    jobs.apply_all_exports(spark, str(cut), state_dir=state)
    resumed = jobs.apply_all_exports(spark, d, state_dir=state)
    assert diff_frames(resumed.toPandas(), full.toPandas()) is None


def test_rate_refresh_is_idempotent_and_history_appends(spark, data_root):
    d = str(data_root / "sf0.01")
    once = jobs.refresh_daily_rates(spark, d, out_dir=tempfile.mkdtemp(prefix="fx-"))
    work = Path(tempfile.mkdtemp(prefix="fx-again-"))
    once.write.parquet(str(work / "fx_rates.parquet"))
    read_table(spark, d, "rate_feed").write.parquet(str(work / "rate_feed.parquet"))
    twice = jobs.refresh_daily_rates(spark, str(work), out_dir=str(work / "out"))
    assert diff_frames(twice.toPandas(), once.toPandas()) is None
    table = str(Path(tempfile.mkdtemp(prefix="hist-")) / "fx_rates")
    stored = read_table(spark, d, "fx_rates").count()
    first = jobs.load_rate_history(spark, d, table_dir=table).count()
    again = jobs.load_rate_history(spark, d, table_dir=table).count()
    assert first > stored and again - first == first - stored


def test_apply_all_exports_redoes_only_unfinished_steps(spark, data_root):
    d = str(data_root / "sf0.001")
    full_state = tempfile.mkdtemp(prefix="apply-full-")
    full = jobs.apply_all_exports(spark, d, state_dir=full_state)
    log = spark.read.parquet(f"{full_state}/_progress").orderBy("step").collect()
    assert len(log) >= 4 and log[0]["outcome"] == "staged" and log[-1]["outcome"] == "published"
    # A stop right after the first export: the log ends with its row.
    cut_state = tempfile.mkdtemp(prefix="apply-stopped-")
    spark.createDataFrame(log[:2], jobs.PROGRESS).write.parquet(f"{cut_state}/_progress")
    resumed = jobs.apply_all_exports(spark, d, state_dir=cut_state)
    assert diff_frames(resumed.toPandas(), full.toPandas()) is None
    redone = spark.read.parquet(f"{cut_state}/_progress").orderBy("step").collect()
    assert [r["step"] for r in redone] == [r["step"] for r in log]
    # Nothing is left to do, so nothing more is written.
    jobs.apply_all_exports(spark, d, state_dir=cut_state)
    assert spark.read.parquet(f"{cut_state}/_progress").count() == len(log)


def test_apply_all_exports_equals_loading_them_one_by_one(spark, data_root):
    d = str(data_root / "sf0.001")
    export, stored = read_table(spark, d, "ledger_export"), read_table(spark, d, "ledger")
    for row in export.groupBy("export_id").agg({"exported_at": "max"}).orderBy("max(exported_at)", "export_id").collect():
        work = Path(tempfile.mkdtemp(prefix="one-by-one-"))
        export.where(export.export_id == row["export_id"]).write.parquet(str(work / "ledger_export.parquet"))
        stored.write.parquet(str(work / "ledger.parquet"))
        stored = jobs.ingest_ledger_export(spark, str(work), out_dir=str(work / "out"))
    together = jobs.apply_all_exports(spark, d, state_dir=tempfile.mkdtemp(prefix="together-"))
    assert diff_frames(together.toPandas(), stored.select(*together.columns).toPandas()) is None


def test_an_ambiguous_export_does_not_stop_the_others(spark):
    """The second of three exports gives one stored trade two new versions."""
    day = dt.date(2025, 1, 2)
    row = lambda version, name="Alpha": ("2025/1/2", name, "A1", "10", "NOK", "5", "growth", None, version)
    sheets = [[row("2")], [row("3"), row("4"), row("1", "Beta")], [row("5"), row("1", "Gamma")]]
    work = Path(tempfile.mkdtemp(prefix="apply-ambiguous-"))
    spark.createDataFrame([(k, dt.datetime(2025, 2, 1 + k), n + 2, *cells) for k, sheet in enumerate(sheets) for n, cells in enumerate(sheet)],
                          SCHEMAS["ledger_export"]).write.parquet(str(work / "ledger_export.parquet"))
    spark.createDataFrame([(day, "Alpha", "A1", 10.0, "NOK", 5, "growth", None, 1)], SCHEMAS["ledger"]).write.parquet(str(work / "ledger.parquet"))
    found = jobs.apply_all_exports(spark, str(work), state_dir=str(work / "state"))
    assert sorted((r["asset_name"], r["version"]) for r in found.collect()) == [("Alpha", 5), ("Gamma", 1)]
    log = spark.read.parquet(str(work / "state" / "_progress")).orderBy("step").collect()
    assert [r["outcome"] for r in log] == ["staged", "merged", "ambiguous", "merged", "published"]


def test_exports_that_change_nothing_leave_the_ledger_as_it_is(spark):
    cells = ("2025/1/2", "Alpha", "A1", "10", "NOK", "5", "growth", None, "1")
    work = Path(tempfile.mkdtemp(prefix="apply-unchanged-"))
    spark.createDataFrame([(k, dt.datetime(2025, 2, k), 2, *cells) for k in (1, 2)], SCHEMAS["ledger_export"]).write.parquet(str(work / "ledger_export.parquet"))
    stored = (dt.date(2025, 1, 2), "Alpha", "A1", 10.0, "NOK", 5, "growth", None, 1)
    spark.createDataFrame([stored], SCHEMAS["ledger"]).write.parquet(str(work / "ledger.parquet"))
    found = jobs.apply_all_exports(spark, str(work), state_dir=str(work / "state"))
    assert [tuple(r) for r in found.collect()] == [stored]
    log = spark.read.parquet(str(work / "state" / "_progress")).orderBy("step").collect()
    assert [r["outcome"] for r in log] == ["staged", "unchanged", "unchanged", "published"]


def test_late_exports_and_a_changed_ledger_redo_later_steps(spark, data_root):
    d = str(data_root / "sf0.001")
    export, stored = read_table(spark, d, "ledger_export"), read_table(spark, d, "ledger")
    ids = [r[0] for r in export.groupBy("export_id").agg({"exported_at": "min"}).orderBy("min(exported_at)").collect()]
    state = tempfile.mkdtemp(prefix="apply-late-")

    def applied(exports, ledger_rows, state_dir):
        work = Path(tempfile.mkdtemp(prefix="apply-late-src-"))
        exports.write.parquet(str(work / "ledger_export.parquet"))
        ledger_rows.write.parquet(str(work / "ledger.parquet"))
        return jobs.apply_all_exports(spark, str(work), state_dir=state_dir).toPandas()

    applied(export.where(export.export_id != ids[-2]), stored, state)
    fresh = lambda: tempfile.mkdtemp(prefix="apply-fresh-")
    assert diff_frames(applied(export, stored, state), applied(export, stored, fresh())) is None
    more = stored.union(stored.limit(1).replace(stored.first()["strategy_name"], "another", ["strategy_name"]))
    assert diff_frames(applied(export, more, state), applied(export, more, fresh())) is None


def test_reports_outlive_builds_over_other_folders(spark, data_root):
    one = jobs.build_portfolio_reports(spark, str(data_root / "sf0.001"))
    rows = one.count()
    folder = one.inputFiles()[0].split("/position_status/")[0]
    jobs.build_portfolio_reports(spark, str(data_root / "odd"))
    assert one.count() == rows
    for name in ("status_by_instrument", "status_by_strategy", "status_by_asset_group"):
        assert spark.read.parquet(f"{folder}/{name}").count() > 0
