"""Trades from arriving sheet exports, in NOK as soon as the rate of their day is known.

Trades may wait for their rate without limit, and a newer rate document corrects
prices already written. So no watermark can close a day: trades are kept in a table
by trade month instead, and a rate that changes converts the months it touches anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjordfolio.functions import to_nok
from fjordfolio.operators.fx import complete_days
from fjordfolio.operators.ledger import parsed_export
from fjordfolio.sources.schemas import LEDGER_EXPORT, RATE_FEED
from fjordfolio.sources.sinks import table_exists

TRADES = ("export_id long, row_no long, date date, asset_name string, currency string, amounts long, "
          "strategy_name string, price double, month date, batch long")
CONVERTED = TRADES.replace("month date", "price_nok double, month date")
RATES = "date date, best struct<fetched_at timestamp, doc_id long, neg_pos int, usdnok double, nokkrw double>, batch long"


def _stored(spark: SparkSession, table_dir: str, name: str, schema: str) -> DataFrame:
    """A table of the job; empty before its first batch."""
    if not table_exists(spark, f"{table_dir}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/{name}")


def _replace(rows: DataFrame, table_dir: str, name: str, *parts: str) -> None:
    """Write ``rows`` in place of the partitions they belong to, and leave all others."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
     .parquet(f"{table_dir}/{name}"))


def _update_rates(documents: DataFrame, table_dir: str, batch: int) -> tuple[DataFrame, list]:
    """The newest rate of every day so far, and the months in which this batch changed one.

    Each batch writes all days, at most one row each, beside those of earlier batches.
    """
    spark = documents.sparkSession
    kept = _stored(spark, table_dir, "rates", RATES).where(F.col("batch") < batch)
    before = kept.where(F.col("batch") == kept.agg(F.max("batch")).scalar()).select("date", "best")
    best = F.struct("fetched_at", "doc_id", (-F.col("day_pos")).alias("neg_pos"), "usdnok", "nokkrw").alias("best")
    arrived = complete_days(documents).where(F.col("date").isNotNull()).select("date", best)
    newest = before.union(arrived).groupBy("date").agg(F.max("best").alias("best"))
    _replace(newest.withColumn("batch", F.lit(batch).cast("long")), table_dir, "rates", "batch")
    rates = _stored(spark, table_dir, "rates", RATES).where(F.col("batch") == batch).select("date", "best")
    changed = rates.join(before.withColumnRenamed("best", "_old"), "date", "left").where(
        ~F.struct("best.usdnok", "best.nokkrw").eqNullSafe(F.struct("_old.usdnok", "_old.nokkrw")))
    months = changed.select(F.trunc("date", "month").alias("month")).distinct().collect()
    return rates.select("date", "best.usdnok", "best.nokkrw"), [row["month"] for row in months]


def _add_trades(exports: DataFrame, table_dir: str, batch: int) -> DataFrame:
    """Keep the batch's valid trades that no earlier batch brought; returns all trades kept."""
    spark = exports.sparkSession
    earlier = _stored(spark, table_dir, "trades", TRADES).where(F.col("batch") < batch)
    # Few exports arrive at once. Their ids let the scan skip the files of all others.
    ids = [row["export_id"] for row in exports.select("export_id").distinct().collect()]
    delivered = earlier.where(F.col("export_id").isin(ids)).select("export_id", "row_no")
    trades = (parsed_export(exports).where("valid").dropDuplicates(["export_id", "row_no"])
              .join(delivered, ["export_id", "row_no"], "left_anti")
              .withColumns({"month": F.trunc("date", "month"), "batch": F.lit(batch).cast("long")}))
    columns = [field.split()[0] for field in TRADES.split(", ")]
    _replace(trades.select(*columns), table_dir, "trades", "batch")
    return _stored(spark, table_dir, "trades", TRADES).where(F.col("batch") <= batch)


def start_trade_conversion(spark: SparkSession, exports: str, documents: str, table_dir: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of all valid trades of arriving exports with their price in NOK.

    ``exports`` and ``documents`` are path patterns of sheet exports and rate
    documents. A trade's rate is that of its own day in the document fetched last;
    without one, prices in USD and KRW are NULL until it comes. Rows and documents
    delivered again change nothing. A batch repeated after a failure writes the same
    partitions again, from trades and rates that are never changed once written.
    """
    exported = spark.readStream.schema(LEDGER_EXPORT).parquet(exports).withColumn("_rates", F.lit(False))
    fetched = spark.readStream.schema(RATE_FEED).parquet(documents).withColumn("_rates", F.lit(True))

    def convert(arrived: DataFrame, batch: int) -> None:
        rates, months = _update_rates(arrived.where("_rates"), table_dir, batch)
        trades = _add_trades(arrived.where("not _rates"), table_dir, batch)
        due = trades.where((F.col("batch") == batch) | F.col("month").isin(months))
        priced = due.join(rates, "date", "left").withColumn("price_nok", to_nok("price", "currency", "usdnok", "nokkrw"))
        columns = [field.split()[0] for field in CONVERTED.split(", ")]
        # Sorted into ranges, so a month with few trades is one file and one with very many is shared by tasks.
        spread = priced.select(*columns).repartitionByRange("batch", "month", "export_id", "row_no")
        _replace(spread, table_dir, "converted", "batch", "month")

    writer = (exported.unionByName(fetched, allowMissingColumns=True).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(convert))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_converted_trades(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table kept by ``start_trade_conversion``."""
    return _stored(spark, table_dir, "converted", CONVERTED).drop("month", "batch")
