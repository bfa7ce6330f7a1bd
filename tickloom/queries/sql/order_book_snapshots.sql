-- uses: timed_depth
WITH updates AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY ts_ms, final_update_id) AS moment
    FROM timed_depth
    WHERE price > 0 AND qty >= 0
), books AS (
    SELECT
        m.symbol,
        m.bucket_ms,
        side,
        price,
        arg_max(qty, moment) AS qty,
        max(moment) AS set_at,
        max(moment) FILTER (qty > 0) AS posted_at
    FROM (SELECT DISTINCT symbol, bucket_ms FROM updates) m
    JOIN updates u ON u.symbol = m.symbol AND u.bucket_ms <= m.bucket_ms
    GROUP BY m.symbol, m.bucket_ms, side, price
), standing AS (
    FROM books own
    WHERE qty > 0 AND NOT EXISTS (
        FROM books other
        WHERE other.symbol = own.symbol AND other.bucket_ms = own.bucket_ms AND other.side <> own.side
            AND other.posted_at > own.set_at
            AND if(own.side = 'bid', other.price <= own.price, other.price >= own.price)
    )
)
SELECT
    symbol,
    bucket_ms,
    side,
    row_number() OVER (PARTITION BY symbol, bucket_ms, side ORDER BY if(side = 'bid', -price, price))::INT AS level_no,
    price,
    qty
FROM standing
QUALIFY level_no <= 5
