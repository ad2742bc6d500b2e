"""Synthetic test documents. None of the text is real, and the edge-case rows are intentional."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.session import create_local_df

_SYLLABLES = (
    "ba be bo da di du ka ko la le li ma mi mo na ne ra ré ro sa si ta te tü".split()
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    kept size node root group bucket key _key __key piece _piece text_hash _text_hash _doc_id matches _matches copies
    _copy target _salt _size score label verdict spans start origin odd.name
""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate seeded random text in which every third word is a stop word and phrases rarely repeat."""
    rng = random.Random(str(seed))
    stop_words = ["the", "of", "and", "with"]
    words = (
        rng.choice(stop_words) if i % 3 == 1 else "".join(rng.choices(_SYLLABLES, k=3))
        for i in range(n_words)
    )
    return " ".join(words)


def perturb_words(text: str, n_words: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_words):
        words[position] = f"other{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from rows of ``doc_id``, ``text`` and optionally ``source``."""
    return create_local_df(
        spark, list(rows), "doc_id bigint, text string, source string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def tokenizer_file(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
