-- uses: timed_trade
FROM timed_trade WHERE price > 0 AND quantity > 0
