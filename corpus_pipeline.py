"""Five-stage pipeline that converts raw documents into binary training data.

Each stage takes the SparkSession, the previous stage's output and the source table directory.
Every stage except the last preserves the document schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratecast.llm.decontamination import drop_contaminated
from ratecast.llm.jobs import store_tokens
from ratecast.llm.mixing import mix_sources
from ratecast.llm.near_duplicates import drop_near_duplicates
from ratecast.llm.quality_rules import filter_passing_documents
from ratecast.session import resolve_output_dir
from ratecast.sources.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_passing_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their ID."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs to a new output directory and return each row's file location and checksum."""
    return store_tokens(docs).checksums(spark)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixture", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet for the next stage to read."""
    output_dir = f"{resolve_output_dir(spark, None)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
