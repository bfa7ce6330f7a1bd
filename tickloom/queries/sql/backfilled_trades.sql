-- uses: trade_ticks, timed_agg_trade
WITH second_arrivals AS (
    FROM (
        SELECT * REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(quantity), quantity, NULL) AS quantity)
        FROM trade_batches
        WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_id
        ORDER BY
            recv_unix, recv_iso, event_type, event_time, price, quantity,
            buyer_order_id, seller_order_id, trade_time, is_the_buyer_the_market_maker
    ) = 1
), known AS (
    SELECT *, 'captured' AS source FROM trade_ticks
    UNION ALL BY NAME
    SELECT *, trunc(recv_unix * 1000)::BIGINT AS ts_ms, 'second' AS source
    FROM second_arrivals ANTI JOIN trade_ticks USING (symbol, trade_id)
    WHERE price > 0 AND quantity > 0
), covered AS (
    SELECT a.*, count(k.trade_id) AS n_known, coalesce(sum(k.quantity), 0) AS qty_known
    FROM timed_agg_trade a
    LEFT JOIN known k ON k.symbol = a.symbol AND k.trade_id BETWEEN a.first_trade_id AND a.last_trade_id
    WHERE a.price > 0 AND a.quantity > 0
    GROUP BY ALL
), recovered AS (
    SELECT * REPLACE (quantity - qty_known AS quantity), 'aggregate' AS source
    FROM (
        SELECT *, unnest(generate_series(first_trade_id, last_trade_id)) AS trade_id
        FROM covered
        WHERE n_known = last_trade_id::HUGEINT - first_trade_id AND quantity - qty_known > 1e-9 * quantity
    ) ANTI JOIN known USING (symbol, trade_id)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY aggregate_trade_id) = 1
)
SELECT symbol, trade_id, price, quantity, trade_time, is_the_buyer_the_market_maker, ts_ms, source
FROM (FROM known UNION ALL BY NAME FROM recovered)
