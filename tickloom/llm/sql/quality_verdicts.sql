WITH split AS (
    SELECT
        doc_id,
        source,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT *, coalesce(text, '') AS body FROM documents)
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (
            SELECT doc_id, place
            FROM (
                SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
                FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
                WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
            )
            QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
        )
    )
    GROUP BY doc_id
), measured AS (
    SELECT
        *,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed
            OR n_symbols > 0.1e0 * n_words
            OR n_dup_lines > 0.3e0 * n_lines
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS any_failed
    FROM (
        SELECT
            doc_id,
            source,
            len(words) AS n_words,
            coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
            n_symbols,
            len(lines) AS n_lines,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(repeated.n_repeat_words, 0) AS n_repeat_words
        FROM split LEFT JOIN repeated USING (doc_id)
    )
), hosts AS (
    SELECT source, count(*)::DOUBLE AS n, count_if(any_failed)::DOUBLE AS k, sum(k) OVER () / sum(n) OVER () AS mean
    FROM measured
    WHERE source IS NOT NULL
    GROUP BY source
), spread AS (
    SELECT
        sum(n * (k / n - mean) ** 2) - any_value(mean * (1 - mean)) * (count(*) - 1) AS excess,
        any_value(mean * (1 - mean)) * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS greatest_excess,
        if(excess > 0 AND greatest_excess > 0, least(greatest(greatest_excess / excess - 1, 2), 10000), 10000) AS weight
    FROM hosts
), rates AS (
    SELECT source, (k + mean * weight) / (n + weight) AS host_failure_rate FROM hosts, spread
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    base_failed,
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    any_failed,
    host_failure_rate
FROM measured LEFT JOIN rates USING (source)
