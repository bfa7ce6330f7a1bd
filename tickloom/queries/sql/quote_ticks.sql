-- uses: timed_book_ticker
SELECT
    symbol,
    order_book_update_id AS id,
    ts_ms,
    bucket_ms,
    best_bid_price AS bid,
    best_ask_price AS ask,
    best_bid_qty AS bid_qty,
    best_ask_qty AS ask_qty,
    (ask + bid) / 2 AS midpoint
FROM timed_book_ticker
WHERE best_bid_price > 0 AND best_ask_price > 0
