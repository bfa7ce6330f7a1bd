-- uses: features_minute
SELECT metric, list(x) AS all_values
FROM features_minute UNPIVOT (x FOR metric IN (n_trades, qty_sum, vwap, spread, mid))
GROUP BY metric
