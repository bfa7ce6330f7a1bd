WITH ids AS (
    SELECT symbol, trade_id, min(trunc(recv_unix * 1000))::BIGINT AS ts_ms
    FROM stage_trade
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    symbol,
    trade_id + 1 AS first_missing_id,
    lead(trade_id) OVER series - 1 AS last_missing_id,
    lead(trade_id) OVER series - trade_id - 1 AS n_missing,
    ts_ms AS before_ts_ms,
    lead(ts_ms) OVER series AS after_ts_ms
FROM ids
WINDOW series AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY n_missing > 0
