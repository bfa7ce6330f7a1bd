-- uses: trade_ticks
SELECT symbol, list(quantity) AS sizes FROM trade_ticks GROUP BY symbol
