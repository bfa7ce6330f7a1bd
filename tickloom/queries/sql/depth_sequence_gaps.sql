WITH updates AS (
    SELECT
        symbol,
        final_update_id,
        min(first_update_id) AS first_update_id,
        lag(final_update_id) OVER (PARTITION BY symbol ORDER BY final_update_id) AS previous_final_id,
        min(trunc(recv_unix * 1000))::BIGINT AS ts_ms
    FROM stage_depth
    WHERE symbol IS NOT NULL AND first_update_id IS NOT NULL AND final_update_id IS NOT NULL
    GROUP BY symbol, final_update_id
)
SELECT
    symbol,
    final_update_id,
    first_update_id,
    previous_final_id,
    first_update_id - previous_final_id - 1 AS n_missing,
    if(n_missing > 0, 'gap', 'overlap') AS kind,
    ts_ms
FROM updates
WHERE n_missing <> 0
