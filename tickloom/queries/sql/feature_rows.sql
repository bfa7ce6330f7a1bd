-- uses: feature_inputs, spread_features, top_of_book_features, return_features, trade_features, volume_zscores, imbalance_features
WITH unfilled AS (
    SELECT
        symbol, bucket_ms, n_trades::DOUBLE AS n_trades, i.qty_sum, vwap, i.imb, i.spread, i.mid, vol5m,
        px_close AS last_price, spread_bp, d_spread_bp, quote_staleness_ms, ret_1m, ret_2m, ret_5m, rv_3m, rv_10m,
        taker_imb, i.taker_qty_tot, taker_qty_z_30, depth_imb_top1, microprice_premium_bp, vwap_premium_bp,
        d_imb_1m, imb_z_30, spread_z_30, qty_sum_z_30,
        sin(radians(6 * minute(epoch_ms(bucket_ms)))) AS min_sin,
        cos(radians(6 * minute(epoch_ms(bucket_ms)))) AS min_cos,
        sin(radians(15 * hour(epoch_ms(bucket_ms)))) AS hour_sin,
        cos(radians(15 * hour(epoch_ms(bucket_ms)))) AS hour_cos
    FROM feature_inputs i
    JOIN spread_features USING (symbol, bucket_ms)
    JOIN top_of_book_features USING (symbol, bucket_ms)
    JOIN return_features USING (symbol, bucket_ms)
    JOIN trade_features USING (symbol, bucket_ms)
    JOIN volume_zscores USING (symbol, bucket_ms)
    JOIN imbalance_features USING (symbol, bucket_ms)
)
SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bucket_ms) FROM unfilled
