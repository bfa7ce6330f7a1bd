-- uses: quote_ticks
WITH runs AS (
    SELECT *, count(*) FILTER (ask >= bid) OVER series AS run, lead(ts_ms) OVER series AS next_ms
    FROM quote_ticks
    WINDOW series AS (PARTITION BY symbol ORDER BY ts_ms, id)
)
SELECT
    symbol,
    first(id ORDER BY ts_ms, id) AS first_update_id,
    min(ts_ms) AS start_ts_ms,
    last(next_ms ORDER BY ts_ms, id) AS end_ts_ms,
    count(*) AS n_quotes,
    max(10000 * (bid - ask) / midpoint) AS max_cross_bp
FROM runs
WHERE ask < bid
GROUP BY symbol, run
