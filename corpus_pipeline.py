"""Prepares the ``documents`` table for training a language model.

Each stage takes what the one before it kept. Quality rules and the toxicity model reject documents,
one document of each group of near-duplicates stays, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm import near_duplicates, packing, quality, toxicity
from feedqa.llm.texts import read_definition, tokenizer_path
from feedqa.session import new_work_dir
from feedqa.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return quality.filter_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model trained on the labelled documents finds toxic."""
    scorer = toxicity.train(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    name = "toxicity"
    while name in map(str.lower, docs.columns):
        name += "_"
    return toxicity.score(docs, scorer, name=name).where(F.col(name) < toxicity.THRESHOLD).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token sequences to train on, one row for each piece of a document in them."""
    return packing.pack(docs, read_definition(tokenizer_path("byte_bpe_50k.json")), end_id=0)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs, folder = read_table(spark, tables, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
