-- uses: labelled_minutes, trade_totals, book_imbalance, rolling_vol_5m
SELECT
    labelled_minutes.*,
    n_trades,
    qty_sum,
    vwap,
    taker_buy_qty - taker_sell_qty AS taker_net,
    coalesce(taker_buy_qty + taker_sell_qty, 0) AS taker_qty_tot,
    imb,
    vol5m,
    px_close
FROM labelled_minutes
LEFT JOIN trade_totals USING (symbol, bucket_ms)
LEFT JOIN book_imbalance USING (symbol, bucket_ms)
LEFT JOIN rolling_vol_5m USING (symbol, bucket_ms)
