-- uses: feature_inputs, zscores
SELECT symbol, bucket_ms, imb, imb - lag(imb) OVER (PARTITION BY symbol ORDER BY bucket_ms) AS d_imb_1m, imb_z_30
FROM feature_inputs JOIN zscores USING (symbol, bucket_ms)
