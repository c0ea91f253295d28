"""Plan shape: no Python in the hot path, pruned scans, no ledger shuffle for rates."""

from __future__ import annotations

import re

import pytest

from fjordfolio.operators.reports import status_rollup_by_region
from fjordfolio.plans import queries as q
from fjordfolio.sources.schemas import LEDGER_CELLS
from fjordfolio.sources.sheet_csv import read_csv_exports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_join_broadcasts_the_rates(spark, data_root):
    df = q.transactions_in_nok(spark, str(data_root / "sf0.001"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_ledger_scan_reads_only_needed_columns(spark, data_root):
    df = q.holdings_timeline(spark, str(data_root / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "asset_id" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("query", [q.transactions_in_nok_asof, q.instruments_in_nok, q.unconvertible_trades],
                         ids=lambda f: f.__name__)
def test_rates_are_broadcast_by_their_size(spark, data_root, query):
    text = plan_text(query(spark, str(data_root / "sf0.01")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_distinct_instruments_read_the_ledger_once(spark, data_root):
    text = plan_text(q.approx_distinct_instruments_by_strategy(spark, str(data_root / "sf0.001")))
    assert text.count("FileScan") == 1


def test_region_rollup_without_instruments_has_a_total(spark, data_root):
    rows = status_rollup_by_region(q.status_by_instrument(spark, str(data_root / "sf0.001")).limit(0)).collect()
    assert [tuple(row) for row in rows] == [("total", None, None, None, None, None, 0)]


def dealt(df) -> list[str]:
    """The plan's exchanges, each with the steps between it and the next ones."""
    return re.split(r"(?=\b(?:Broadcast)?Exchange )", plan_text(df))[1:]


def test_csv_lines_are_not_shuffled(spark, tmp_path):
    folder = tmp_path / "export_id=1" / "exported_at=2025-02-01"
    folder.mkdir(parents=True)
    (folder / "export.csv").write_text(",".join(LEDGER_CELLS) + "\n")
    parts = [part for part in dealt(read_csv_exports(spark, str(tmp_path))) if part.startswith("Exchange")]
    assert parts and all("Aggregate" in part for part in parts)


def test_csv_text_is_not_sent_through_python(spark, tmp_path):
    folder = tmp_path / "export_id=1" / "exported_at=2025-02-01"
    folder.mkdir(parents=True)
    (folder / "export.csv").write_text(",".join(LEDGER_CELLS) + "\n")
    text = plan_text(read_csv_exports(spark, str(tmp_path)))
    sent = re.findall(r"ArrowEvalPython \[_counts\((.*)\)#\d+\]", text)
    assert "MapInArrow" not in text and sent
    assert all(re.match(r"xxhash64\([^()]*\), \(octet_length\(", numbers) for numbers in sent)
