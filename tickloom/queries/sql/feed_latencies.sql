WITH stamps AS (
    SELECT 'agg_trade' AS feed, event_time, recv_unix FROM stage_agg_trade
    UNION ALL SELECT 'trade', event_time, recv_unix FROM stage_trade
    UNION ALL SELECT 'klines1', event_time, recv_unix FROM stage_klines1
    UNION ALL SELECT 'klines3', event_time, recv_unix FROM stage_klines3
    UNION ALL SELECT 'klines5', event_time, recv_unix FROM stage_klines5
    UNION ALL SELECT 'ticker', event_time, recv_unix FROM stage_ticker
    UNION ALL SELECT 'depth', event_time, recv_unix FROM stage_depth
)
SELECT
    feed,
    ts_ms // 3600000 * 3600000 AS hour_ms,
    count(*) FILTER (ts_ms // 60000 <> event_time // 60000) AS n_other_minute,
    list(ts_ms - event_time) AS latencies
FROM (SELECT *, trunc(recv_unix * 1000)::BIGINT AS ts_ms FROM stamps)
WHERE event_time > 0
GROUP BY 1, 2
