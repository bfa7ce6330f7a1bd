-- uses: trade_totals, closing_quotes
WITH joined AS (
    SELECT symbol, bucket_ms, n_trades::DOUBLE AS n_trades, qty_sum, vwap, spread, mid
    FROM trade_totals FULL JOIN closing_quotes USING (symbol, bucket_ms)
), carried AS (
    SELECT
        symbol,
        bucket_ms,
        last_value(COLUMNS(* EXCLUDE (symbol, bucket_ms)) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bucket_ms),
        (5 - list_count([n_trades, qty_sum, vwap, spread, mid]))::INT AS n_missing
    FROM joined
)
SELECT
    symbol,
    bucket_ms,
    coalesce(COLUMNS('n_trades|qty_sum|vwap|spread|mid'), median(COLUMNS('n_trades|qty_sum|vwap|spread|mid')) OVER ()),
    n_missing
FROM carried
