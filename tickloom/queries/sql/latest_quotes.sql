-- uses: quote_ticks
SELECT DISTINCT ON (symbol)
    symbol,
    id AS order_book_update_id,
    ts_ms,
    bid AS best_bid,
    bid_qty,
    ask AS best_ask,
    ask_qty,
    if(ask < bid, NULL, midpoint) AS mid
FROM quote_ticks
ORDER BY ts_ms DESC, id DESC
