"""Mix sources to target weights using systematic sampling. Only DataFrame functions are used.

Each document's expected number of copies is ``target / source_size``. These expectations are accumulated
within each source and shifted by a single random offset. A document is emitted once for every integer in
its interval of the cumulative sum, so its copy count is the expectation rounded down or up. Ordering
documents by length samples short and long ones evenly and keeps the sampled word count near the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.frames import WORD_PATTERN, doc_id, text_or_empty, unique_column_names
from ratecast.operators.ranking import with_row_position
from ratecast.session import materialize

# Lengths within about 6% of each other form one size class, which is salted into 256 buckets to limit
# skew. Each row_number window partition then covers only one bucket.
_BINS_PER_LOG_UNIT = 16
_SALT_BITS = 8

# Use exact decimal arithmetic so that a rounding error cannot add an extra copy.
_RATE_TYPE = "decimal(18, 10)"


@dataclass(frozen=True)
class Mixture:
    """Settings that determine how many words to sample from each source.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source
    is capped at ``max_epochs`` times its own word count, and the excess is redistributed to the others by
    weight. ``weights`` maps sources to weights, defaulting to 0. If it is a sequence, its values are
    assigned round-robin to the sources in code point order, with null last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5.0, 2.0, 1.0)
    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and no weight, budget or limit may be negative"
            )


def plan_mixture(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` and ``copies`` per row.

    Null is treated as a separate source. A source with no words has a target of 0 and yields no copies.
    Null ids and duplicate rows are sampled like any other row. The result depends on the seed, not on
    the input partitioning.
    """
    input_df = docs.select(doc_id(), F.col("source").cast("string"), "text")
    plan_df, result_exprs = _sample_documents(input_df, mixture)
    return plan_df.select(
        "doc_id",
        "source",
        *(column.alias(name) for name, column in result_exprs.items()),
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the mixed corpus, replicating each document with all its columns according to ``plan_mixture``."""
    plan_df, result_exprs = _sample_documents(docs, mixture)
    (copy_col,) = unique_column_names(plan_df, "copy")
    with_copy_counts = plan_df.withColumn(copy_col, result_exprs["copies"].cast("int"))
    exploded_df = with_copy_counts.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col(copy_col)))
    )
    return exploded_df.drop(*(set(exploded_df.columns) - set(docs.columns)))


def _sample_documents(
    docs: DataFrame, mixture: Mixture
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with temporary columns added, and the result expressions over those columns."""
    base_names = (
        "source_key",
        "size_class",
        "salt",
        "size",
        "order",
        "rows_before",
        "source_size",
        "target",
    )
    temp_cols = dict(zip(base_names, unique_column_names(docs, *base_names)))
    source_key, _, _, size, sort_key, rows_before, source_size, target = (
        F.col(name) for name in temp_cols.values()
    )
    bucket_cols = [temp_cols[name] for name in base_names[:3]]

    bucketed_df = docs.withColumns(
        {
            # Non-null join key that preserves the source order, with null last.
            temp_cols["source_key"]: F.coalesce(
                F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
            ),
            temp_cols["size"]: F.regexp_count(
                text_or_empty(), F.lit(WORD_PATTERN)
            ).cast("bigint"),
            temp_cols["order"]: F.xxhash64(
                F.lit(mixture.seed), doc_id(), text_or_empty()
            ),
        }
    ).withColumns(
        {
            temp_cols["size_class"]: F.coalesce(
                F.floor(F.log(size) * _BINS_PER_LOG_UNIT), F.lit(-1)
            ),
            temp_cols["salt"]: F.shiftright(sort_key, 64 - _SALT_BITS),
        }
    )
    bucket_counts = (
        bucketed_df.groupBy(*bucket_cols)
        .agg(F.count("*"), F.sum(size))
        .toDF(*base_names[:3], "n_rows", "n_words")
    )
    bucket_offsets = _with_cell_offsets(
        materialize(bucket_counts), mixture
    ).withColumnsRenamed(temp_cols)

    position = rows_before + F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(sort_key)
    )
    rate = F.coalesce(F.try_divide(target, source_size), F.lit(0.0)).cast(_RATE_TYPE)
    offset = (
        F.pmod(F.xxhash64(F.lit(mixture.seed), source_key), F.lit(10**9)) / 1e9
    ).cast(_RATE_TYPE)
    cumulative_copies = position.cast("decimal(18, 0)") * rate + offset
    copies = (F.floor(cumulative_copies) - F.floor(cumulative_copies - rate)).cast(
        "bigint"
    )
    result_exprs = {
        "size": size,
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }
    return (
        bucketed_df.join(bucket_offsets.hint("shuffle_hash"), bucket_cols),
        result_exprs,
    )


def _with_cell_offsets(bucket_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each bucket's row offset within its source, along with the source's size and target."""

    def rows_before(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("n_rows").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("n_rows")

    class_cols = ["source_key", "size_class"]
    sources = bucket_counts.groupBy("source_key").agg(
        F.sum("n_words").alias("source_size")
    )
    class_offsets = (
        bucket_counts.groupBy(*class_cols)
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            *class_cols, rows_before(["source_key"], "size_class").alias("class_start")
        )
        .join(
            _allocate_budget(_with_source_weights(sources, mixture.weights), mixture),
            "source_key",
        )
    )
    row_offset = (F.col("class_start") + rows_before(class_cols, "salt")).alias(
        "rows_before"
    )
    return bucket_counts.join(class_offsets, class_cols).select(
        *class_cols, "salt", row_offset, "source_size", "target"
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit(["1" if source is None else f"0{source}" for source in weights])
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        )
    ranked = with_row_position(
        sources.withColumn("corpus", F.lit(0)), ["corpus"], ["source_key"]
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("row_position") % len(weights)).cast("int")
    ]
    return ranked.select("source_key", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources exhaust the budget."""
    sources = materialize(sources)
    cap = F.col("source_size") * float(mixture.max_epochs)
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("all_words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.select(
                "source_key",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        n_capped = totals.n_full
        remaining_budget = (
            mixture.budget * totals.all_words - mixture.max_epochs * totals.full_words
        )
        words_per_weight = max(words_per_weight, remaining_budget / totals.open_weight)
