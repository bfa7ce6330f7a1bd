-- uses: decoded_klines1, decoded_klines3, decoded_klines5
SELECT 'klines1' AS feed, * FROM decoded_klines1
UNION ALL SELECT 'klines3', * FROM decoded_klines3
UNION ALL SELECT 'klines5', * FROM decoded_klines5
