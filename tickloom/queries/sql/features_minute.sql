-- uses: trade_totals, closing_quotes, book_imbalance, rolling_vol_5m
SELECT symbol, bucket_ms, n_trades, qty_sum, vwap, imb, spread, mid, vol5m
FROM trade_totals
FULL JOIN closing_quotes USING (symbol, bucket_ms)
FULL JOIN rolling_vol_5m USING (symbol, bucket_ms)
LEFT JOIN book_imbalance USING (symbol, bucket_ms)
