-- uses: trade_totals
SELECT * EXCLUDE (taker_buy_qty, taker_sell_qty) FROM trade_totals
