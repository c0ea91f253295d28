"""Sheet snapshots over time: how long each row stood, and how the stored ledger departs from one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.functions import clean_cell
from fjordfolio.sources.schemas import LEDGER_CELLS


def sheet_row_history(export: DataFrame) -> DataFrame:
    """From when to when each distinct sheet row stood on the sheet, and how often.

    Exports are ordered by time, then id. A run of consecutive exports with the same
    number of copies of a row gives one row; ``valid_to`` is the time of the export
    that ended it, NULL for rows still there. So every past export is the rows whose
    run includes it, each taken ``n`` times. Cells compare after trimming. Rows are
    counted per export before they are dealt by content, so a row typed very often,
    such as an empty one, is one row per export by then.
    """
    taken = ["exported_at", "export_id"]
    in_time = Window.orderBy(*taken)  # one row per export
    exports = export.select(*taken).distinct().select(
        F.col("exported_at").alias("_at"), F.col("export_id").alias("_id"),
        F.row_number().over(in_time).alias("_place"), F.lead("exported_at").over(in_time).alias("_next"))
    counts = (export.select(*taken, *(clean_cell(c).alias(c) for c in LEDGER_CELLS))
              .groupBy(*taken, *LEDGER_CELLS).agg(F.count(F.lit(1)).alias("n")))
    placed = counts.join(exports, (F.col("exported_at") == F.col("_at")) & (F.col("export_id") == F.col("_id")))
    of_row = Window.partitionBy(*LEDGER_CELLS).orderBy("_place")
    goes_on = (F.lag("_place").over(of_row) == F.col("_place") - 1) & (F.lag("n").over(of_row) == F.col("n"))
    opened = placed.withColumn("_opens", F.when(goes_on, 0).otherwise(1))
    runs = opened.withColumn("_run", F.sum("_opens").over(of_row)).groupBy(*LEDGER_CELLS, "_run").agg(
        F.first("n").alias("n"), F.min(F.struct("_place", "export_id", "exported_at")).alias("_first"),
        F.max(F.struct("_place", "export_id", "_next")).alias("_last"))
    return runs.select(*LEDGER_CELLS, "n", F.col("_first.export_id").alias("first_export"),
                       F.col("_last.export_id").alias("last_export"),
                       F.col("_first.exported_at").alias("valid_from"), F.col("_last._next").alias("valid_to"))


def ledger_differences(stored: DataFrame, target: DataFrame) -> DataFrame:
    """Rows to remove from and add to the stored ledger to make it equal ``target``.

    Both are compared as multisets in one aggregation, where NULL equals NULL.
    """
    stored_rows = stored.select(*LEDGER_CELLS, F.lit(-1).alias("_d"))
    totals = (stored_rows.unionByName(target.select(*LEDGER_CELLS, F.lit(1).alias("_d")))
              .groupBy(*LEDGER_CELLS).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0))
    change = F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return totals.select(change.alias("change"), *LEDGER_CELLS, F.abs("_d").cast("long").alias("n"))
