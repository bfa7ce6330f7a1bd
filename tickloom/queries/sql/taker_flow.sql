-- uses: trade_totals
SELECT symbol, bucket_ms, taker_buy_qty, taker_sell_qty, n_trades AS trade_count FROM trade_totals
