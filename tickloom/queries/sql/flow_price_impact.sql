-- uses: mid_returns, trade_totals
WITH points AS (
    SELECT symbol, 10000 * ret AS y, coalesce(taker_buy_qty - taker_sell_qty, 0) AS x
    FROM mid_returns LEFT JOIN trade_totals USING (symbol, bucket_ms)
)
SELECT
    symbol,
    count(*) AS n_minutes,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN covar_pop(x, y) / var_pop(x) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    slope * covar_pop(x, y) / var_pop(y) AS r_squared
FROM points
GROUP BY symbol
HAVING count(*) >= 5
