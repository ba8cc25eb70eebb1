"""From raw documents to packed training sequences, in stages that each leave a table behind."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depthbook.llm import mixing, packing, quality, secrets, simhash
from depthbook.llm.tables import read, result_of


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random strings within the texts."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into tokens and pack them into sequences of 1024."""
    return packing.packed_report(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it.

    The results of the stages stay in the shared checkpoint folder, the tables that they
    needed on the way do not.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = result_of(spark, partial(stage, spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
