-- uses: feature_inputs, zscores
SELECT symbol, bucket_ms, qty_sum, taker_qty_tot, qty_sum_z_30, taker_qty_z_30
FROM feature_inputs JOIN zscores USING (symbol, bucket_ms)
