-- uses: timed_ticker
FROM timed_ticker WHERE last_price > 0
