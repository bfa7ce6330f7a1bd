-- uses: trade_ticks, quote_ticks
SELECT
    t.symbol,
    trade_id,
    t.ts_ms,
    price,
    quantity,
    id AS order_book_update_id,
    bid AS best_bid,
    ask AS best_ask,
    t.ts_ms - q.ts_ms AS quote_age_ms,
    CASE WHEN ask >= bid THEN 20000 * abs(price - midpoint) / midpoint END AS effective_spread_bp
FROM trade_ticks t
ASOF LEFT JOIN (SELECT DISTINCT ON (symbol, ts_ms) * FROM quote_ticks ORDER BY id DESC) q
    ON q.symbol = t.symbol AND q.ts_ms <= t.ts_ms
