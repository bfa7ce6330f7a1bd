-- uses: trade_ticks, quote_ticks
WITH mids AS (
    SELECT symbol, ts_ms, arg_max(midpoint, id) AS mid FROM quote_ticks WHERE ask >= bid GROUP BY ALL
), takers AS (
    SELECT *, if(is_the_buyer_the_market_maker, -1, 1) AS sign, unnest([1, 30, 300]) AS horizon_s
    FROM trade_ticks
    WHERE is_the_buyer_the_market_maker IS NOT NULL
)
SELECT
    t.symbol,
    horizon_s,
    count(*) AS n_trades,
    weighted_avg(10000 * sign * (price - m0.mid) / m0.mid, quantity) AS cost_bp,
    weighted_avg(10000 * sign * (m1.mid - m0.mid) / m0.mid, quantity) AS impact_bp
FROM takers t
ASOF JOIN mids m0 ON m0.symbol = t.symbol AND m0.ts_ms <= t.ts_ms
ASOF JOIN mids m1 ON m1.symbol = t.symbol AND m1.ts_ms <= t.ts_ms + 1000 * horizon_s
GROUP BY t.symbol, horizon_s
