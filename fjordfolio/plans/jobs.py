"""Jobs that publish tables: the nightly report build, ledger loads, rate loads.

Each job reads its sources with declared schemas, writes its results as
Parquet tables under an output folder (by default inside the session's
warehouse), and returns the published table read back from storage.  Scalar
decisions (can this export load? are there changes?) come from one-row
aggregates; no data rows pass through the Spark driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordfolio import __version__
from fjordfolio.operators import checks, fx, ledger, portfolio, prices, snapshots
from fjordfolio.sources.schemas import LEDGER_CELLS, SCHEMAS
from fjordfolio.sources.sheet_csv import read_csv_exports
from fjordfolio.sources.sinks import (append_rows, new_run_dir, publish_view, table_exists,
                                      warehouse_dir, write_table)
from fjordfolio.sources.tables import read_table


def _sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def folder_key(path: str) -> str:
    """Short stable key naming the state folder of a job over ``path``.

    The library version is part of the key, so progress logs and stream
    checkpoints written by an older release are never resumed by a newer one
    whose rules may differ.
    """
    return hashlib.sha1(f"{__version__}|{path}".encode("utf-8")).hexdigest()[:12]


# ---------------------------------------------------------------- nightly report build

def build_portfolio_reports(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Convert, net and value positions; publish the fact, three reports and test results.

    The fact is written once, replacing the previous one, and the reports are
    computed from the written fact and written as tables beside it, where later
    sessions find them.  This session also has them as views.  Each data folder
    has an output folder of its own.  Failing data tests are recorded, not raised.
    """
    out = (out_dir or f"{warehouse_dir(spark)}/portfolio/{folder_key(data_dir)}").rstrip("/")

    def published(rows: DataFrame, name: str) -> DataFrame:
        return publish_view(write_table(rows, f"{out}/{name}"), name)

    led, rates, inst, strat = _sources(spark, data_dir, "ledger", "fx_rates", "instruments",
                                       "strategies")
    inst_nok = portfolio.instruments_in_nok(inst, rates)
    fact = published(portfolio.position_status(led, rates, inst), "position_status")
    by_inst = published(portfolio.status_by_instrument(fact, inst_nok), "status_by_instrument")
    by_strat = published(portfolio.status_by_strategy(fact), "status_by_strategy")
    by_group = published(portfolio.status_by_asset_group(by_inst), "status_by_asset_group")
    agree = portfolio.balance_consistency(by_inst, by_group, by_strat)
    results = checks.data_test_results(led, rates, inst, strat, fact, agree)
    write_table(results, f"{out}/data_test_results")
    return fact


# ---------------------------------------------------------------- ledger loads

def _changes_to_load(stored: DataFrame, parsed: DataFrame, path: str) -> tuple[DataFrame | None, str]:
    """What one export's parsed rows change, written to ``path``, or None with the reason.

    The load decision comes first, from one-row counts, so a rejected or
    unchanged export writes nothing. The write cuts lineage, so a lost executor
    costs a re-read.
    """
    changes = ledger.changed_rows(parsed.where(F.col("parses")), stored) \
        .select("export_id", "row_no", *LEDGER_CELLS).persist()
    try:
        decision = ledger.load_blockers(parsed, changes).first()
        if decision["n_unparsable"] or decision["n_incomplete"]:
            return None, "rejected"
        if not decision["n_changes"]:
            return None, "unchanged"
        return write_table(changes, path), "merged"
    finally:
        changes.unpersist()


def ingest_ledger_export(spark: SparkSession, data_dir: str, export_id: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Load one sheet export (default the latest) into the stored ledger.

    The export is read with its all-text schema.  When any row cannot load,
    or a change lacks a currency or strategy, the stored ledger is returned
    untouched; when nothing changed, nothing is written.
    """
    export, stored = _sources(spark, data_dir, "ledger_export", "ledger")
    work = out_dir or new_run_dir(spark, "ingest_ledger_export")
    parsed = ledger.parsed_export(ledger.export_rows(export, export_id))
    changes, _ = _changes_to_load(stored, parsed, f"{work}/staged_changes")
    if changes is None:
        return stored
    # The stored rows are joined once and written with a mark on those that changes met.
    # The marks then tell which changes are new trades, and these go to the same table.
    updated = write_table(ledger.updated_rows(stored, changes), f"{work}/ledger")
    append_rows(ledger.inserted_rows(updated, changes).withColumn("held", F.lit(False)), f"{work}/ledger")
    return spark.read.schema(SCHEMAS["ledger"]).parquet(f"{work}/ledger")


def reconcile_ledger_with_sheet(spark: SparkSession, data_dir: str, export_id: int | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Make the stored ledger equal one sheet export (default the latest); returns what changed.

    Loads never delete, so rows taken off the sheet, old versions and surplus copies
    pile up in the ledger. The repaired ledger is written to ``ledger`` in the job's
    folder. If any row of the export can't be stored, or there is no such export, nothing
    is written and no row is returned.
    """
    export, stored = _sources(spark, data_dir, "ledger_export", "ledger")
    rows = ledger.parsed_export(ledger.export_rows(export, export_id))
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valid")).alias("n_invalid")).first()
    if not found["n"] or found["n_invalid"]:
        return snapshots.ledger_differences(stored.limit(0), stored.limit(0))
    work = out_dir or new_run_dir(spark, "reconcile_ledger_with_sheet")
    return snapshots.ledger_differences(stored, write_table(rows.select(*LEDGER_CELLS), f"{work}/ledger"))


def sheet_row_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write from when to when each row stood on the trade sheet."""
    (export,) = _sources(spark, data_dir, "ledger_export")
    out = out_dir or new_run_dir(spark, "sheet_row_history")
    return write_table(snapshots.sheet_row_history(export), f"{out}/sheet_row_history")


def import_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all sheet exports that lie under ``csv_dir`` as CSV files to the raw export table."""
    out = out_dir or new_run_dir(spark, "import_csv_exports")
    return write_table(read_csv_exports(spark, csv_dir), f"{out}/ledger_export.parquet")


PROGRESS = "started_from string, exports string, step bigint, outcome string, path string"


def _content_mark(table: DataFrame) -> str:
    """A short text that changes when any row of ``table`` does, whatever the rows' order."""
    row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return f"stored:{row[0]}:{row[1]}"


def apply_all_exports(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply every export to the stored ledger in export time order, resumably.

    Exports repeat most of the ledger, so the trades for which any of them differs
    from it are set apart first. Only these few go from one export to the next; all
    other rows are joined and written once, at the end, whatever the number of exports.

    An export that can't be loaded leaves the ledger as it is, and the next one follows.
    So does one that lists a stored trade twice with new versions, as nothing tells
    which of them counts. The progress log says ``rejected`` or ``ambiguous``.

    A progress log has a row for each finished step of each batch of exports, and for
    the ledger that the batch started from. A restarted job goes on after the last
    finished step. Later on, finished batches count as long as they started from the
    same ledger and no export has come between them. So an export that arrives late,
    or a change of the stored ledger, redoes what comes after it. The loop is over
    exports (a short list of ids), never over data rows.
    """
    state = (state_dir or f"{warehouse_dir(spark)}/apply_all_exports/{folder_key(data_dir)}")
    progress = f"{state}/_progress"
    export, stored = _sources(spark, data_dir, "ledger_export", "ledger")
    todo = [str(r["export_id"]) for r in
            ledger.export_order(export).orderBy("exported_at", "export_id").collect()]
    done: dict[tuple[str, str], dict[int, tuple[str, str]]] = {}
    if table_exists(spark, progress):
        for r in spark.read.schema(PROGRESS).parquet(progress).collect():
            done.setdefault((r["started_from"], r["exports"]), {})[r["step"]] = (r["outcome"], r["path"])

    started_from, current = _content_mark(stored), stored
    batches = {key: steps[PUBLISHED][1] for key, steps in done.items() if PUBLISHED in steps}
    while todo:
        prefixes = [n for n in range(len(todo), 0, -1) if (started_from, ",".join(todo[:n])) in batches]
        if not prefixes:
            break
        started_from = batches[started_from, ",".join(todo[:prefixes[0]])]
        current = spark.read.schema(SCHEMAS["ledger"]).parquet(started_from)
        todo = todo[prefixes[0]:]
    if not todo:
        return current.select(*LEDGER_CELLS)

    steps = done.get((started_from, ",".join(todo)), {})
    run = f"{state}/{new_run_dir(spark, 'batch').rsplit('/', 1)[-1]}"

    def log(step: int, outcome: str, path: str) -> None:
        append_rows(spark.createDataFrame([(started_from, ",".join(todo), step, outcome, path)], PROGRESS), progress)

    if STAGED not in steps:
        _stage_changed_trades(export.where(F.col("export_id").isin([int(x) for x in todo])), current, run)
        log(STAGED, "staged", run)
    staged = steps.get(STAGED, ("", run))[1]
    # There are no files to tell the columns from when no export changes anything.
    staged_rows = spark.read.schema(ledger.parsed_export(export).schema).parquet(f"{staged}/rows")
    part_path = f"{staged}/ledger_part"
    for step, export_id in enumerate(todo):
        if step in steps:
            part_path = steps[step][1]
            continue
        part = spark.read.schema(SCHEMAS["ledger"]).parquet(part_path)
        rows = staged_rows.where(F.col("export_id") == F.lit(int(export_id)))
        changes, outcome = _changes_to_load(part, rows, f"{run}/export-{export_id}/staged_changes")
        if changes is not None and not ledger.ambiguous_trades(part, changes).isEmpty():
            outcome = "ambiguous"
        elif changes is not None:
            part_path = f"{run}/export-{export_id}/ledger_part"
            write_table(ledger.merge_ledger(part, changes), part_path)
        log(step, outcome, part_path)
    others = ledger.of_trades(current.select(*LEDGER_CELLS), spark.read.parquet(f"{staged}/trades"), "left_anti")
    part = spark.read.schema(SCHEMAS["ledger"]).parquet(part_path)
    published = write_table(others.unionByName(part), f"{run}/ledger")
    log(PUBLISHED, "published", f"{run}/ledger")
    return published


# Steps of a batch before its first export and after its last one.
STAGED, PUBLISHED = -1, 1_000_000_000


def _stage_changed_trades(export: DataFrame, stored: DataFrame, path: str) -> None:
    """Write what the exports change: the trades, their stored rows and their export rows.

    Rows that do not parse are kept with the export rows, as they stop their export.
    So are rows without a name, which always count as new. Exports are parsed once.
    """
    parsed = write_table(ledger.parsed_export(export), f"{path}/parsed", partition_by=["export_id"])
    trades = write_table(ledger.changed_trades(parsed.where(F.col("parses")), stored), f"{path}/trades")
    write_table(ledger.of_trades(stored.select(*LEDGER_CELLS), trades, "left_semi"), f"{path}/ledger_part")
    plain = F.col("parses") & F.col("asset_name").isNotNull()
    rows = ledger.of_trades(parsed.where(plain), trades, "left_semi").unionByName(parsed.where(~plain))
    write_table(rows, f"{path}/rows", partition_by=["export_id"])


def ledger_parse_errors(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Quarantine every cell that stops an export row from loading, as a table."""
    (export,) = _sources(spark, data_dir, "ledger_export")
    out = out_dir or new_run_dir(spark, "ledger_quarantine")
    written = write_table(ledger.ledger_parse_errors(export), f"{out}/quarantine")
    return written.select("export_id", "row_no", "column", "raw_value")


# ---------------------------------------------------------------- rate loads

def refresh_daily_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert each daily document's first complete day into the rate table.

    Documents are parsed with a fixed schema; those without a complete day
    are skipped.  For every date the latest fetch decides.  The new table is
    written to a fresh folder, so the stored table is never overwritten while
    it is read; running twice gives the same table.
    """
    feed, stored = _sources(spark, data_dir, "rate_feed", "fx_rates")
    out = out_dir or new_run_dir(spark, "fx_rates")
    updated = fx.upsert_rates(stored.select("date", "usdnok", "nokkrw"), fx.daily_rate_updates(feed))
    return write_table(updated, f"{out}/fx_rates")


def load_rate_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the trailing two years of complete days of history documents.

    Rows are appended as they are, without deduplication: dates already stored
    or given by several documents appear again.  Only new rows are written, to a
    folder of their own; the table is the stored rates and that folder together.
    """
    feed, stored = _sources(spark, data_dir, "rate_feed", "fx_rates")
    table = table_dir or f"{new_run_dir(spark, 'fx_rates_history')}/fx_rates"
    schema = SCHEMAS["fx_rates"]
    append_rows(fx.history_rows(feed), table)
    return stored.select(schema.names).union(spark.read.schema(schema).parquet(table))


def refresh_instrument_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the instrument list anew, with every price at its latest market close."""
    inst, closes, led = _sources(spark, data_dir, "instruments", "daily_closes", "ledger")
    out = out_dir or new_run_dir(spark, "instruments")
    return write_table(prices.refreshed_instruments(inst, closes, led), f"{out}/instruments")


# ---------------------------------------------------------------- staging

def staged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged ledger, instruments, rates and strategies as views."""
    led, inst, strat, rates = _sources(spark, data_dir, "ledger", "instruments", "strategies",
                                       "fx_rates")
    publish_view(portfolio.stage_ledger(led), "stg_transactions")
    publish_view(portfolio.stage_instruments(inst), "stg_assets")
    publish_view(portfolio.stage_rates(rates), "stg_fx")
    return publish_view(portfolio.stage_strategies(strat), "stg_strategies")
