"""From raw documents to packed training sequences.

``STAGES`` runs in order; every stage takes the documents that the one before it
kept, as stored on shared storage, and gives documents with the same columns,
until the last one turns them into sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm import mixing, packing, quality_rules, secret_scan, simhash
from retail_lake.llm.tables import read_table, stored


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside the whole row, which no added column can then change."""
    return docs.select(F.struct("*").alias("_row"), *columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; NULL and empty texts don't."""
    trees = quality_rules.train(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(_with_row(docs, "text"), trees).filter("kept").select("_row.*")


def first_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of repeated rows one stays. Rows without an id can't be told apart by it, so
    they all stay unless their texts are equal.
    """
    copies = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` brought up to date."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(_with_row(docs, "text")))
    changed = F.col("_row").withField("text", F.col("text")).withField(
        "n_chars", F.when(F.size("secret_spans") == 0, F.col("_row.n_chars")).otherwise(F.length("text").cast("long")))
    return masked.select(changed.alias("_row")).select("_row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(mixing.mix_sources(_with_row(docs, "doc_id", "source", "text"))).select("_row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, packing.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", first_of_each_group),
    ("secrets", without_secrets),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the result is the last stage's."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
