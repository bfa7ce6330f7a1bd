-- uses: closing_quotes, quote_ticks
WITH horizons AS (
    SELECT *, bucket_ms + offset_ms AS start_ms, start_ms + 1000 * horizon_s AS end_ms
    FROM (
        SELECT *, unnest([0, 60000, 60000, 60000, 60000]) AS offset_ms, unnest([30, 10, 30, 60, 300]) AS horizon_s
        FROM closing_quotes
    )
    WHERE mid IS NOT NULL
)
SELECT h.*, q.midpoint AS future_mid, q.ts_ms AS future_ts_ms, sign(q.midpoint - h.mid) AS direction
FROM horizons h
ASOF JOIN (SELECT DISTINCT ON (symbol, ts_ms) * FROM quote_ticks ORDER BY id DESC) q
    ON q.symbol = h.symbol AND q.ts_ms <= h.end_ms
WHERE q.ts_ms > h.start_ms
