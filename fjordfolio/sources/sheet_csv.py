"""Read sheet exports delivered as CSV files, with the row number of every record.

A quoted cell may hold line breaks, so where a record starts depends on all the
quotes before it. Files are still read in blocks, many at a time: each block
counts its quotes and lines, a short list of blocks tells how each one begins,
and then every line knows its record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fjordfolio.sources.schemas import LEDGER_CELLS, LEDGER_EXPORT

FILE = ("export_id", "exported_at", "file")
BLOCK = (*FILE, "block")
COUNTS = ("odd", "_before", "_lines", "_even")


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Count quotes and lines through each block; lines come in the order of their file."""
    block, odd, lines, even = None, 0, 0, 0
    for here, quotes in batches:
        here, quotes = (column.to_numpy(zero_copy_only=False) for column in (here, quotes))
        turns = np.flatnonzero(here[1:] != here[:-1]) + 1
        counted = np.empty((len(COUNTS), len(quotes)), dtype=np.int64)
        for first, end in zip([0, *turns], [*turns, len(quotes)]):
            if first == end:
                continue
            if here[first] != block:
                block, odd, lines, even = here[first], 0, 0, 0
            odds = (odd + np.cumsum(quotes[first:end], dtype=np.int64)) % 2
            counted[0, first:end] = odds
            counted[1, first:end] = np.concatenate([[odd if lines else -1], odds[:-1]])
            counted[2, first:end] = lines + np.arange(1, end - first + 1)
            counted[3, first:end] = even + np.cumsum(odds == 0)
            odd, lines, even = odds[-1], counted[2, end - 1], counted[3, end - 1]
        yield pa.StructArray.from_arrays([*map(pa.array, counted)], names=[*COUNTS])


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with counts within their block, made while it is read, so no text is moved for them.

    ``odd``: whether the quotes up to the line's end are odd in number; ``_before``: the same for
    the line before, or -1; ``_lines``: lines so far; ``_even``: those of them that are not odd.
    Python gets two numbers a line: one that tells its block from the next, and its quotes.
    """
    text = (spark.read.option("lineSep", "\n").schema("value string, export_id bigint, exported_at timestamp").text(path)
            .select("export_id", "exported_at", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
                    "value"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    # Not deterministic, as a line's counts depend on the lines before it: no filter may go first.
    counts = _counts.asNondeterministic()(F.xxhash64("file", "block"), quotes)
    return text.select("*", counts.alias("counts")).select(*text.columns, "counts.*")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of each file: its number, from 1, and its text."""
    lines = _numbered_lines(spark, path)
    blocks = lines.groupBy(*BLOCK).agg(F.max("_lines").alias("lines"), F.max("_even").alias("even"),
                                       F.max_by("odd", "place").alias("turns"))
    before = Window.partitionBy(*FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opens", F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2)
    ends = F.when(F.col("opens") == 0, F.col("even")).otherwise(F.col("lines") - F.col("even"))
    blocks = blocks.withColumn("done", F.coalesce(F.sum(ends).over(before), F.lit(0)))

    # The list of blocks is short, whatever the size of the files.
    placed = lines.join(F.broadcast(blocks.select(*BLOCK, "opens", "done")), [*BLOCK])
    # A line ends its record if the quotes up to its end are even in number.
    last = F.col("odd") == F.col("opens")
    ended = F.when(F.col("opens") == 0, F.col("_even")).otherwise(F.col("_lines") - F.col("_even"))
    # Most lines are a record each. The first one of a block may go on with one of the block before.
    placed = placed.select(*BLOCK, "place", "value", (last & (F.col("_before") == F.col("opens"))).alias("whole"),
                           (F.col("done") + ended + F.when(last, 0).otherwise(1)).alias("row_no"))
    parts = placed.where(~F.col("whole")).groupBy(*FILE, "row_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("parts"))
    joined = parts.select(*FILE, "row_no", F.array_join(F.transform("parts", lambda x: x["value"]), "\n").alias("value"))
    return placed.where("whole").select(*FILE, "row_no", "value").unionByName(joined)


def _is_data() -> Column:
    """False for a header that names the nine cells; any other makes the job fail."""
    names = F.regexp_replace("value", r'^\x{FEFF}|["\r]', "")
    other = F.raise_error(F.concat(F.lit("the header of a sheet export must name the nine cells, not: "), names))
    return F.when(F.col("row_no") > 1, True).when(names == ",".join(LEDGER_CELLS), False).otherwise(other.cast("boolean"))


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """All exports under ``path`` as raw export rows, every cell as text.

    Files lie in folders ``export_id=<id>/exported_at=<time>``, one file per export,
    with a header line. Cells keep their spaces, quotes, backslashes and line breaks;
    an empty cell is NULL. Quotes inside a cell are doubled. ``row_no`` is the record's
    place in the file, where the header is 1. Equal and empty rows stay.
    """
    records = _records(spark, path)
    text = ", ".join(f"{cell} string" for cell in LEDGER_CELLS)
    # Files may end lines with a carriage return, too; it stands after the last cell.
    line = F.regexp_replace("value", "\r$", "")
    cells = F.from_csv(line, F.lit(text), {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"})
    rows = records.where(_is_data()).select(
        "export_id", "exported_at", F.col("row_no").cast("bigint").alias("row_no"), cells.alias("cells"))
    return rows.select("export_id", "exported_at", "row_no",
                       *(F.nullif(F.col(f"cells.{cell}"), F.lit("")).alias(cell) for cell in LEDGER_CELLS)
                       ).select(LEDGER_EXPORT.names)
