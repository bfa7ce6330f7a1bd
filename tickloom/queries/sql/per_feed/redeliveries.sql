-- uses: staged_{feed}
WITH copies AS (
    SELECT
        symbol,
        count(*) AS n,
        count(DISTINCT ({payload})) AS n_contents,
        max(trunc(recv_unix * 1000)) - min(trunc(recv_unix * 1000)) AS delay_ms
    FROM staged_{feed}
    WHERE {has_key}
    GROUP BY {key}
)
SELECT
    '{feed}' AS feed,
    symbol,
    sum(n)::BIGINT AS n_rows,
    count(*) AS n_keys,
    count(*) FILTER (n > 1) AS n_repeated_keys,
    count(*) FILTER (n_contents > 1) AS n_conflicting_keys,
    max(delay_ms)::BIGINT AS max_repeat_delay_ms
FROM copies
GROUP BY symbol
