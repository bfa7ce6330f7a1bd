-- uses: receipts
WITH pauses AS (
    SELECT ts_ms, ts_ms - lag(ts_ms) OVER (ORDER BY ts_ms) AS pause FROM (SELECT DISTINCT ts_ms FROM receipts)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause >= 3000) OVER (ORDER BY ts_ms) AS session_no FROM pauses
)
SELECT
    session_no,
    min(ts_ms) AS start_ts_ms,
    max(ts_ms) AS end_ts_ms,
    count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols,
    min(ts_ms) - lag(max(ts_ms)) OVER (ORDER BY session_no) AS outage_before_ms
FROM receipts JOIN numbered USING (ts_ms)
GROUP BY session_no
