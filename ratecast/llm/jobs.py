"""Jobs that run each corpus operator with its production settings on a full table from ``source``."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.chat import format_conversations
from ratecast.llm.decontamination import find_benchmark_items
from ratecast.llm.frames import doc_id, text_or_empty
from ratecast.llm.main_text import extract_main_text, fit_weights
from ratecast.llm.mixing import plan_mixture
from ratecast.llm.near_duplicates import near_duplicate_groups
from ratecast.llm.quality_classifier import QualityClassifier
from ratecast.llm.quality_rules import apply_rules
from ratecast.llm.repeated_spans import remove_repeated_spans
from ratecast.llm.sharding import assign_shards
from ratecast.llm.token_store import TokenStore
from ratecast.session import resolve_output_dir
from ratecast.sources.tables import read_table

log = logging.getLogger(__name__)


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicate_groups(read_table(spark, source, "documents"))


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark contamination flag, match count and closest item by edit distance."""
    doc_matches = find_benchmark_items(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return doc_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_matches",
        "get(matches, 0).item_id AS item_id",
        "get(matches, 0).n_edits AS n_edits",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, source, "pages")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word, symbol and line counts and whether it passes the quality rules."""
    report = apply_rules(read_table(spark, source, "documents"))
    return report.withColumn("failed_rules", F.array_join("failed_rules", ","))


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return format_conversations(read_table(spark, source, "conversations"))


def shard_assignment(
    spark: SparkSession, source: str, *, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    docs = read_table(spark, source, "documents").select(
        doc_id(), "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(docs, n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality classifier and score each document. Labels for a third of the ids are held out for evaluation."""
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")
    docs = read_table(spark, source, "documents")
    labels = (
        read_table(spark, source, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = QualityClassifier.fit(docs, labels)
    scored = docs.select(
        doc_id(), is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def repeated_span_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_spans(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_files(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as token ids and return each document's location and checksum, read back from the files."""
    return store_tokens(
        read_table(spark, source, "documents"), output_dir, tokenizer_file
    ).checksums(spark)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the data mixture, with its source's size and target."""
    plan = plan_mixture(read_table(spark, source, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> TokenStore:
    """Write a token store to a new output subdirectory, using a tokenizer from ``TOKENIZER_DIR`` by default."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    store_dir = (
        f"{resolve_output_dir(docs.sparkSession, output_dir)}/tokens-{uuid.uuid4().hex}"
    )
    log.info("Token files go to %s", store_dir)
    return TokenStore.write(docs, store_dir, tokenizer_file)


JOBS = (
    near_duplicate_report,
    contamination_report,
    page_texts,
    quality_rule_report,
    formatted_conversations,
    shard_assignment,
    quality_scores,
    repeated_span_report,
    token_files,
    source_mixture,
)
