-- uses: quote_ticks
SELECT DISTINCT ON (symbol, bucket_ms)
    symbol,
    bucket_ms,
    bid AS best_bid,
    ask AS best_ask,
    if(ask < bid, NULL, ask - bid) AS spread,
    if(ask < bid, NULL, midpoint) AS mid,
    ts_ms AS src_ts_ms,
    bid_qty,
    ask_qty
FROM quote_ticks
ORDER BY ts_ms DESC, id DESC
