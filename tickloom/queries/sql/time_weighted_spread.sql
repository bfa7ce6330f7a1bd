-- uses: quote_ticks
WITH spells AS (
    SELECT *, lead(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms, id) AS until_ms FROM quote_ticks WHERE ask >= bid
), pieces AS (
    SELECT *, least(until_ms, clock_ms + 60000) - greatest(ts_ms, clock_ms) AS stood_ms
    FROM (SELECT *, unnest(range(bucket_ms, until_ms, 60000)) AS clock_ms FROM spells)
)
SELECT
    symbol,
    clock_ms AS bucket_ms,
    sum(stood_ms)::BIGINT AS covered_ms,
    weighted_avg(midpoint, stood_ms) AS mid,
    weighted_avg(10000 * (ask - bid) / midpoint, stood_ms) AS spread_bp
FROM pieces
WHERE stood_ms > 0
GROUP BY symbol, clock_ms
