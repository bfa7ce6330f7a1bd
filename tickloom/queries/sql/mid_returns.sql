-- uses: closing_quotes
SELECT now.symbol, now.bucket_ms, ln(now.mid / previous.mid) AS ret
FROM closing_quotes now
JOIN closing_quotes previous ON previous.symbol = now.symbol AND previous.bucket_ms = now.bucket_ms - 60000
WHERE ret IS NOT NULL
