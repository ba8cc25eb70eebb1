"""The corpus operators over a folder of tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthbook.llm import approx_search, exact_search, first_fit, licenses, mixing, packing, quality, secrets, simhash, toxicity
from depthbook.llm.tables import read


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, to leave poor ones out of a training set."""
    return quality.score_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def largest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 exact best matches of every twentieth vector, as ground truth for faster searches."""
    return exact_search.top_products(read(spark, sf_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the 20 nearest neighbours of every twentieth vector, by vantage-point trees."""
    return approx_search.nearest_vectors(read(spark, sf_dir, "embeddings"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names, to honour or exclude them."""
    return licenses.license_report(read(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds credentials, so that no model learns them."""
    return secrets.secret_report(read(spark, sf_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.duplicate_classes(read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return packing.packed_report(read(spark, sf_dir, "documents"))


def mixture_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.words_taken(read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.score_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def unpadded_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens or a smaller power of two."""
    return first_fit.packing_report(read(spark, sf_dir, "documents"))
