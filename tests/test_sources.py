"""Sources and sinks by round trip through fresh folders."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from pathlib import Path

import pytest
from fjordfolio.plans import jobs
from fjordfolio.sources.schemas import SCHEMAS
from fjordfolio.sources.sinks import append_rows, table_exists, write_table
from fjordfolio.sources.tables import read_table


# Cells made up for the test, with all that a CSV file has to quote.
SHEET = [
    ["2025/1/2", " Alpha ", "A1", "10.5", "USD", "3", "growth", "line one\nline two", "1"],
    ["2025/01/03", "북음미디어\u3000", "", "1,234.50", "NOK", "7.5", "pension", 'said "hi"', ""],
    [""] * 9,
    ["2025/6/31", "Beta", "B1", "5", "", "1", '"', '\r\n,"\n\n"",\\"', "x\\"],
    ["2025/6/30", "\ttab", "\\n", "5", "NOK", "1", "a\r", "\n", "\u00a0"],
    ["2025/6/30", "\ttab", "\\n", "5", "NOK", "1", "a\r", "\n", "\u00a0"],
]


def test_a_csv_file_with_other_columns_is_refused(spark):
    folder = Path(tempfile.mkdtemp(prefix="sheet-csv-")) / "export_id=1" / "exported_at=2025-02-01"
    folder.mkdir(parents=True)
    (folder / "export.csv").write_text("date,price\n2025/1/1,3\n")
    with pytest.raises(Exception, match="must name the nine cells"):
        jobs.import_csv_exports(spark, str(folder.parent.parent))


def test_table_write_append_and_read_back(spark, data_root):
    fx = read_table(spark, str(data_root / "sf0.001"), "fx_rates")
    target = str(Path(tempfile.mkdtemp(prefix="sink-")) / "fx_rates")
    assert not table_exists(spark, target)
    written = write_table(fx, target)
    assert table_exists(spark, target)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, fx.collect()))
    extra = spark.createDataFrame([(dt.date(2030, 1, 1), 1.0, 2.0)], SCHEMAS["fx_rates"])
    append_rows(extra, target)
    again = spark.read.schema(SCHEMAS["fx_rates"]).parquet(target)
    assert again.count() == fx.count() + 1
