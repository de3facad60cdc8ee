"""One job per operator: each reads whole tables of a folder and returns the full result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm import (
    bpe, chat, collocations, decontamination, dialogue_repair, language_model, line_dedup, near_duplicates, personal_data, quality,
    search, vector_duplicates,
)
from strongroom.session import staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """A rank file of the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_ranks()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: words hit, and the number and digest of the items found."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document against those labelled as good, and whether it is accepted."""
    return quality.select_by_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents already hold."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_removed_lines")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training sample from each participant's point of view."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.PATTERNS)
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by the backoff model and by single words."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 20."""
    documents = _table(spark, folder, "documents")
    queries = documents.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.top_documents(documents, queries)


def repaired_dialogues(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every dialogue's cheapest repair, and the digest of the repaired turns."""
    plans = staged(dialogue_repair.plan_repairs(conversations), "repair-plans")
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The turns of a dialogue come one after the other, so a digest needs no dialogue whole."""
        current, digests, ids = None, [], []
        for batch in batches:
            for conv_id, place, edit, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "edit", "role", "text"))):
                if place == 1:
                    if current is not None:
                        digests.append(current.hexdigest())
                    ids.append(conv_id)
                    current, between = hashlib.sha256(), ""
                if edit != "Delete":
                    current.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            done = pa.RecordBatch.from_arrays([pa.array(ids[:len(digests)], batch["conv_id"].type), pa.array(digests, pa.string())],
                                              ["id", "repaired_sha256"])
            kept, ids, digests = batch["conv_id"].type, ids[len(digests):], []
            yield done
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kept), pa.array([current.hexdigest()])], ["id", "repaired_sha256"])

    digests = dialogue_repair.apply_repairs(conversations, plans).mapInArrow(digest, f"id {kind}, repaired_sha256 string")
    return plans.drop("roles", "faults").join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of every language."""
    return collocations.collocations(_table(spark, folder, "documents"), best=2000)


def vector_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))
