-- uses: timed_{feed}
SELECT '{feed}' AS table_name, symbol, ts_ms AS time_ms, NULL::BIGINT AS n_trades FROM timed_{feed}
