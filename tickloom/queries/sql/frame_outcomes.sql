-- uses: routed_frames
SELECT
    epoch_us(recv_ts) // 3600000000 * 3600000 AS hour_ms,
    outcome,
    count(*) AS n_frames,
    sum(strlen(value))::BIGINT AS n_bytes,
    max(strlen(value)) AS max_bytes
FROM routed_frames
GROUP BY ALL
