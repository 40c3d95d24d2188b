"""Preparing a text corpus: filter, deduplicate, mix and encode documents.

Each stage takes the session, the documents so far and the folder of the source tables,
and returns the documents that go on. ``run`` writes every stage's result as Parquet in
the cluster's shared folder and hands the stored rows to the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.mixing import mixed_order
from tierwise.llm.near_duplicates import near_duplicate_groups
from tierwise.llm.pieces import encode_text
from tierwise.llm.quality import good_documents
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.storage import cut_lineage


# Columns that stages add for later ones; input columns must not have these names.
ROW, POSITION = "_pipeline_row", "_pipeline_position"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents with a row id of their own in the column ROW, in stored order.

    A doc_id may be null or stand in several rows, so stages tell rows apart by this.
    It is stored before use, because a row computed again could get another one.
    """
    if ROW in docs.columns:
        return docs
    return cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()), "row-ids")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with a row id for the next stages."""
    good = good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return good if ROW in docs.columns else good.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    docs = with_row_ids(docs)
    groups = near_duplicate_groups(docs.select(F.col(ROW).alias("doc_id"), "text"))
    firsts = groups.filter("component_id = doc_id").select(F.col("doc_id").alias(ROW))
    return docs.join(firsts, ROW, "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left empty go."""
    docs = with_row_ids(docs)
    cleaned = remove_repeated_passages(docs.select(F.col(ROW).alias("doc_id"), "text")).filter(
        "n_removed > 0").select(F.col("doc_id").alias(ROW), F.col("text").alias("_pipeline_text"))
    text = F.coalesce("_pipeline_text", "text")
    return (docs.join(cleaned, ROW, "left").withColumns({"text": text, "n_chars": F.length(text).cast("long")})
            .filter("text != ''").select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in an order that follows the sources' target weights."""
    return mixed_order(docs, position=POSITION)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of every document, as little-endian unsigned 32-bit integers.

    Sorted by ``position``, the documents are in mixed order.
    """
    return encode_text(docs, keep=(POSITION,)).select(
        "doc_id", F.col(POSITION).alias("position"), "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
