"""DuckDB reference queries for the corpus jobs that can be expressed in SQL, using their default settings."""

from ratecast.llm.quality_rules import STOP_WORDS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_STOP_WORDS = sorted(
    {
        variant
        for word in STOP_WORDS
        for variant in (word, word.capitalize(), word.upper())
    }
)
_WORD_POSITIONS_CTE = """placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)"""


def _ngram_sql(n_words: int) -> str:
    return f"concat_ws(' ', {', '.join(f'lead(word, {n}) OVER onward' for n in range(n_words))})"


NEAR_DUPLICATE_REPORT = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
),
{_WORD_POSITIONS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, {_ngram_sql(5)} AS shingle FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
),
held AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id"""

QUALITY_RULE_REPORT = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
{_WORD_POSITIONS_CTE},
phrases AS (
    SELECT doc_id, place, {_ngram_sql(3)} AS phrase FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= n_words - 2
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step) GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        (SELECT count(*) FROM placed p WHERE p.doc_id = split.doc_id AND word IN {tuple(_STOP_WORDS)}) AS n_stop_words,
        len(lines) AS n_lines, len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•]\s')]) AS n_bullet_lines,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(100 * n_repeat_words > 50 * n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(20 * n_stop_words < n_words, 'few_stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'cut_off_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged"""
