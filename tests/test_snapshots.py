"""Sheet history and ledger repair: hand-worked cases, and exports rebuilt from their history."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from fjordfolio.operators import snapshots
from fjordfolio.plans import jobs
from fjordfolio.sources.schemas import LEDGER, LEDGER_EXPORT


def cells(name, version="1"):
    return "2025/1/2", name, None, "10", "NOK", "3", "s", None, version


def exports_of(spark, sheets):
    """One export for each (id, day, rows)."""
    rows = [(i, dt.datetime(2025, 2, day), k + 2, *row) for i, day, sheet in sheets for k, row in enumerate(sheet)]
    return spark.createDataFrame(rows, LEDGER_EXPORT)


def test_runs_of_a_row(spark):
    a, b = cells("a"), cells("b")
    sheets = [(3, 1, [a, b]), (1, 2, [a, cells(" a "), b]), (2, 3, [a, a]), (4, 4, [b, a, a])]
    history = snapshots.sheet_row_history(exports_of(spark, sheets)).collect()
    got = {(r.asset_name, r.n, r.first_export, r.last_export, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history}
    assert got == {("a", 1, 3, 3, 1, 2), ("a", 2, 1, 4, 2, None), ("b", 1, 3, 1, 1, 3), ("b", 1, 4, 4, 4, None)}
    assert len(history) == 4


def trade(name, version=1):
    return dt.date(2025, 1, 2), name, None, 10.0, "NOK", 3, "s", None, version


@pytest.fixture
def folder(spark, tmp_path):
    """A data folder with a ledger that has a gone row, an old version and a surplus copy."""
    stored = [trade("a"), trade("a"), trade("b"), trade("gone"), trade(None)]
    spark.createDataFrame(stored, LEDGER).write.parquet(str(tmp_path / "ledger.parquet"))
    sheets = [(1, 2, [cells("a"), cells("b", "2"), cells(None)]), (2, 1, [cells("a", "x")])]
    exports_of(spark, sheets).write.parquet(str(tmp_path / "ledger_export.parquet"))
    return tmp_path


def test_repair_makes_the_ledger_equal_the_sheet(spark, folder):
    changes = jobs.reconcile_ledger_with_sheet(spark, str(folder), out_dir=str(folder / "out")).collect()
    assert {(r.change, r.asset_name, r.version, r.n) for r in changes} == {
        ("removed", "a", 1, 1), ("removed", "b", 1, 1), ("removed", "gone", 1, 1), ("added", "b", 2, 1)}
    repaired = spark.read.schema(LEDGER).parquet(str(folder / "out/ledger"))
    assert Counter(map(tuple, repaired.collect())) == Counter([trade("a"), trade("b", 2), trade(None)])
    assert snapshots.ledger_differences(repaired, repaired).count() == 0


def test_invalid_or_missing_exports_repair_nothing(spark, folder):
    for export_id in (2, 99):
        out = folder / f"out-{export_id}"
        assert jobs.reconcile_ledger_with_sheet(spark, str(folder), export_id, str(out)).count() == 0
        assert not out.exists()
