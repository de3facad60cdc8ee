"""Turns raw documents into a clean, tokenized training corpus.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept and
returns what it keeps; ``folder`` holds the other tables. The first stage gives every row a number
of its own, by which it is judged, so ids may repeat or be missing. Texts of null are kept by
every filter, as nothing speaks against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.bpe import encode_documents
from strongroom.llm.decontamination import contamination
from strongroom.llm.line_dedup import remove_repeated_lines
from strongroom.llm.near_duplicates import near_duplicates
from strongroom.llm.quality import select_by_quality
from strongroom.llm.queries import tokenizer_ranks
from strongroom.operators.keys import assign_surrogate_keys
from strongroom.session import staged


ROW = "row_number"
"""Column of the rows' numbers."""


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with stored numbers that rise with the id; rows without an id come last."""
    if ROW in docs.columns:
        return docs
    placed = docs.withColumn("place", F.monotonically_increasing_id())  # tells equal rows apart
    return assign_surrogate_keys(
        placed, ROW, [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("place")]).drop("place")


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with the row's number as ``doc_id``."""
    return docs.withColumnRenamed("doc_id", "given_id").withColumnRenamed(ROW, "doc_id")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose number is not the ``doc_id`` of a dropped row."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the importance resampling does not draw."""
    docs = _numbered(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs.select("doc_id", ROW), "doc_id").select(
        F.col(ROW).alias("doc_id"), "quality")
    return _without(docs, select_by_quality(_by_row(docs), labels).where("NOT accepted"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that earlier documents hold; ``n_chars`` follows the text."""
    docs = _numbered(docs)
    cut = remove_repeated_lines(_by_row(docs)).withColumnRenamed("doc_id", ROW).withColumnRenamed("given_id", "doc_id")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(
            F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the near-duplicate with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, near_duplicates(_by_row(docs)).where("doc_id != class_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    docs = _numbered(docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, contamination(_by_row(docs), benchmark).where("n_hit > 0"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the digest of the text decoded from them."""
    encoded = encode_documents(docs, tokenizer_ranks())
    return encoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table, storing what each returns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
