-- uses: feature_inputs
SELECT
    symbol,
    bucket_ms,
    taker_net / nullif(taker_qty_tot, 0) AS taker_imb,
    taker_qty_tot,
    10000 * (vwap - mid) / mid AS vwap_premium_bp
FROM feature_inputs
