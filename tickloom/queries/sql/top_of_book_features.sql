-- uses: labelled_minutes
SELECT
    symbol,
    bucket_ms,
    bid_qty,
    ask_qty,
    bucket_ms + 60000 - src_ts_ms AS quote_staleness_ms,
    (bid_qty - ask_qty) / nullif(bid_qty + ask_qty, 0) AS depth_imb_top1,
    5000 * spread / mid * depth_imb_top1 AS microprice_premium_bp
FROM labelled_minutes
