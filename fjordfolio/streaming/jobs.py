"""Structured Streaming jobs over arriving exports and rate documents.

Both read Parquet files as a stream, keep their progress and state in a
checkpoint folder, and write with exactly-once sinks, so a job
stopped at any point resumes where it left off without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fjordfolio.operators.fx import complete_days
from fjordfolio.operators.ledger import ledger_parse_errors
from fjordfolio.sources.schemas import FX_RATES, LEDGER_EXPORT, RATE_FEED


def start_export_quarantine(spark: SparkSession, source: str, sink_dir: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Quarantine every unloadable cell of arriving sheet exports.

    ``source`` is a path pattern. It may match files or folders of part files.

    Cells are checked row by row (stateless); only failing cells go through
    de-duplication on (export, row, column), so an export delivered twice
    appears once while the de-duplication state holds just the rare bad
    cells, not every row ever seen.  The Parquet sink with its checkpoint
    commits each batch exactly once.
    """
    exports = spark.readStream.schema(LEDGER_EXPORT).parquet(source)
    bad = (ledger_parse_errors(exports)
           .dropDuplicates(["export_id", "row_no", "column"]))
    writer = (bad.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rate_store_updates(feed: DataFrame) -> DataFrame:
    """Per date, the best complete occurrence over all documents seen so far.

    One aggregation keyed by date: the maximum of (fetch time, doc id, first
    position) picks the newest fetch, ties to the larger doc id, and that
    document's first complete occurrence of the date.  State is one row per
    calendar date.
    """
    days = complete_days(feed).where(F.col("date").isNotNull())
    best = F.max(F.struct(F.col("fetched_at"), F.col("doc_id"),
                          (-F.col("day_pos")).alias("neg_pos"),
                          F.col("usdnok"), F.col("nokkrw"))).alias("best")
    return (days.groupBy("date").agg(best)
            .select("date", "best.usdnok", "best.nokkrw", "best.doc_id"))


def start_rate_store(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep a rate table with one row per date, newest fetch winning.

    ``source`` is a path pattern. It may match files or folders of part files.

    The per-date state lives in the checkpoint's state store.  Each batch
    writes the full table (bounded by the number of dates) in complete mode;
    rewriting a batch after a failure writes the same rows again, so the
    table never double counts.
    """
    feed = spark.readStream.schema(RATE_FEED).parquet(source)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (rate_store_updates(feed).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rate_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rate table kept by ``start_rate_store``: date, usdnok, nokkrw, doc_id."""
    schema = StructType(FX_RATES.fields + [StructField("doc_id", LongType(), True)])
    return spark.read.schema(schema).parquet(table_dir)


QUARANTINE_SCHEMA = StructType([
    StructField("export_id", LongType(), True), StructField("exported_at", TimestampType(), True),
    StructField("row_no", LongType(), True), StructField("column", StringType(), True),
    StructField("raw_value", StringType(), True)])


def read_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The quarantine table written by ``start_export_quarantine``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(sink_dir)
