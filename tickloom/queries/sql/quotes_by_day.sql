-- uses: timed_book_ticker
SELECT
    epoch_ms(ts_ms)::DATE AS day,
    symbol,
    count(*) AS n_quotes,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms,
    min(order_book_update_id) AS min_update_id,
    max(order_book_update_id) AS max_update_id
FROM timed_book_ticker
GROUP BY ALL
