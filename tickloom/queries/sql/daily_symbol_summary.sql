-- uses: trade_ticks, quote_ticks
SELECT
    epoch_ms(ts_ms)::DATE AS day,
    symbol,
    count(price) AS n_trades,
    count(bid) AS n_quotes,
    sum(quantity) AS qty_sum,
    sum(price * quantity) AS turnover,
    max(price) AS high_price,
    min(price) AS low_price,
    coalesce(sum(quantity) FILTER (NOT is_the_buyer_the_market_maker), 0) / sum(quantity) AS taker_buy_share,
    median(10000 * (ask - bid) / midpoint) AS median_spread_bp,
    rank() OVER (PARTITION BY day ORDER BY count(price) DESC)::INT AS activity_rank
FROM (FROM trade_ticks UNION ALL BY NAME FROM quote_ticks WHERE ask >= bid)
GROUP BY day, symbol
