-- uses: keyed_agg_trade, trade_ticks
SELECT
    a.symbol,
    aggregate_trade_id,
    last_trade_id - first_trade_id + 1 AS n_expected,
    count(trade_id) AS n_found,
    coalesce(sum(t.quantity), 0) AS qty_found,
    CASE
        WHEN n_found < n_expected THEN 'missing_trades'
        WHEN a.price IS NULL OR a.quantity IS NULL THEN 'unknown'
        WHEN bool_or(t.price <> a.price) THEN 'price_differs'
        WHEN abs(a.quantity - qty_found) > 1e-9 * qty_found THEN 'quantity_differs'
        ELSE 'match'
    END AS status
FROM keyed_agg_trade a
LEFT JOIN trade_ticks t ON t.symbol = a.symbol AND trade_id BETWEEN first_trade_id AND last_trade_id
WHERE first_trade_id <= last_trade_id
GROUP BY a.symbol, aggregate_trade_id, first_trade_id, last_trade_id, a.price, a.quantity
