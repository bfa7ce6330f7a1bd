-- uses: staged_{feed}, keyed_{feed}
WITH staged AS (
    SELECT
        coalesce(symbol, '') AS name,
        count(*) AS n_staged,
        count(*) FILTER (NOT ({has_key} AND {has_side})) AS n_rejected
    FROM staged_{feed}
    GROUP BY 1
), stored AS (
    SELECT symbol AS name, count(*) AS n, max(trunc(recv_unix * 1000))::BIGINT AS last_ts_ms
    FROM keyed_{feed}
    GROUP BY 1
)
SELECT
    '{feed}' AS feed,
    name AS symbol,
    n_staged,
    n_rejected,
    n_staged - n_rejected - coalesce(n, 0) AS n_ignored,
    coalesce(n, 0) AS n_stored,
    last_ts_ms
FROM staged LEFT JOIN stored USING (name)
