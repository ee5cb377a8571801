"""Plain definitions of the exact text reports in DuckDB's SQL, which the tests compare the queries with."""

from riskframe.llm.measures import INSULTS

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_windows_sql(count: int) -> str:
    """Each place in ``docs`` with the ``count`` words from there on, padded with nulls."""
    words = ", ".join(f"lead(word, {step}) OVER onward" for step in range(count))
    return f"""
        SELECT doc, place, [{words}] AS following
        FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        WINDOW onward AS (PARTITION BY doc ORDER BY place)"""


QUALITY_REPORT = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{_WORD}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD}')] AS lines
    FROM documents
), repeated AS (
    SELECT doc, place FROM ({_word_windows_sql(3)})
    WHERE following[3] IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, following) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        len(lines) AS n_lines, length(regexp_replace(body, '[^\pL\pM]+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{{Lu}}+', '', 'g')) AS n_capitals,
        len(list_intersect(regexp_extract_all(lower(body), '\pL+'), {list(INSULTS)})) AS n_insults
    FROM docs LEFT JOIN covered USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= n_lines AND 100 * n_letters >= 60 * word_chars AND 100 * n_capitals <= 40 * word_chars
        AND n_insults < 2 AS kept
FROM measured
"""

CONTAMINATION_REPORT = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all({_LOWERED}, '{_ALPHANUMERIC_WORD}') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '{_ALPHANUMERIC_WORD}') AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc, place, following[1:width] AS phrase FROM ({_word_windows_sql(10)}), (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(place, place + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all({_LOWERED}, '{_WORD}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc, array_to_string(following, ' ') AS shingle
    FROM ({_word_windows_sql(5)}) WHERE place = 1 OR following[5] IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), links AS (
    SELECT a.doc, b.doc AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc, reached_id) AS (
    SELECT doc, doc_id FROM docs
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc = docs.doc) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.doc = docs.doc) AS component_id
FROM docs
"""
