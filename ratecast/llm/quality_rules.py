"""Rule-based quality filtering. Threshold rules are compiled into a single projection without UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import WORD_PATTERN, doc_id, let, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for with as was on be by at this are from have not".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par pas au sur avec".split(),
    *"el y los se del las por con no una su para es al lo".split(),
)

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A threshold rule that passes if ``count``, or ``count / per``, is between ``low`` and ``high`` inclusive.

    ``count`` and ``per`` are field names from ``text_counts``. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")

    def fails(self, counts: Column) -> Column:
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(
            ~value.between(float(self.low), float(self.high)), F.lit(False)
        )


# Always applied, regardless of which other rules are configured.
BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)

DEFAULT_RULES = (
    Rule("word_length", "word_chars", per="n_words", low=3, high=10),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts`` fields, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    A text is kept if it passes all base rules and all of ``rules``. Null and empty texts have zero counts
    and fail ``too_short``. Rows are evaluated independently, so duplicate rows get the same result.
    """
    evaluated_df = docs.select(
        doc_id(), _evaluate_rules(text_or_empty(), rules, stop_words).alias("verdict")
    )
    return evaluated_df.select(
        "doc_id",
        "verdict.counts.*",
        "verdict.base_failed",
        "verdict.kept",
        "verdict.failed_rules",
    )


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that ``apply_rules`` marks as kept, with all their columns."""
    return docs.filter(_evaluate_rules(text_or_empty(), rules, stop_words)["kept"])


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the text statistics that rules can reference.

    ``n_words`` and ``word_chars`` count the words and their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>``, and ``n_repeat_words`` counts the words covered by any repeated trigram.
    Line counts include only lines containing a word: the total (``n_lines``), duplicates of an earlier
    line (``n_dup_lines``), list items (``n_bullet_lines``) and lines ending in an ellipsis
    (``n_ellipsis_lines``). ``n_stop_words`` counts lowercase, capitalized and uppercase stop words.
    """
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def evaluate(counts: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
            return F.array_compact(
                F.array(*(F.when(rule.fails(counts), rule.name) for rule in rule_set))
            )

        failed_rules = get_failed_rules([*BASE_RULES, *rules])
        return F.struct(
            counts.alias("counts"),
            (F.size(get_failed_rules(BASE_RULES)) > 0).alias("base_failed"),
            (F.size(failed_rules) == 0).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    return let(text_counts(text, stop_words), evaluate)


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams to make duplicates adjacent."""
    n_trigrams = F.size(words) - 2

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[start], words[start + 1], words[start + 2]).alias(
                "words"
            ),
            start.alias("at"),
        )

    def count_covered_positions(trigrams: Column) -> Column:
        def get_word_positions(idx: Column) -> Column:
            return F.array(
                *(
                    trigrams[idx - lag]["at"] + offset
                    for lag in (0, 1)
                    for offset in (0, 1, 2)
                )
            )

        indices = F.sequence(F.lit(1), n_trigrams - 1)
        duplicate_indices = F.filter(
            indices, lambda idx: trigrams[idx]["words"] == trigrams[idx - 1]["words"]
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_trigrams - 1), build_trigram)
    )
    return F.when(n_trigrams > 1, let(trigrams, count_covered_positions)).otherwise(0)
