"""One function per corpus job, each over a whole table of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordfolio.llm import (
    codes,
    decontamination,
    language,
    licenses,
    near_duplicates,
    negatives,
    packing,
    pages,
    repeats,
    spans,
    token_files,
    toxicity,
    vectors,
)
from fjordfolio.llm.storage import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), size=2048)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the benchmark each document holds."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("items")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return what reading the files back gives."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of earlier documents go."""
    return repeats.repeats_report(table(spark, folder, "documents"), size=13)


def repeated_byte_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every run of 200 bytes that also stands elsewhere goes."""
    return spans.spans_report(table(spark, folder, "documents"), size=200)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, at a five-word shingle similarity of 0.8."""
    return near_duplicates.duplicate_classes(table(spark, folder, "documents"), size=5, least=0.8)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.license_scan(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a held-out fifth to judge the predictions by."""
    return language.languages(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by inner product, among all."""
    return vectors.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector.

    Every seventh vector gets the next of the ten labels first, so that some near
    vectors differ in label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four bytes for every vector, the squared error of each, and the sum of errors by label.

    `codebooks_sha256` is the hash of all entries' components, to tell codebooks apart.
    """
    rows, books = codes.compressed_vectors(table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    entries = ",".join(str(x) for book in books for x in book.entries.ravel())
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, rows["label"].eqNullSafe(sums["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return pages.page_texts(table(spark, folder, "pages"))
