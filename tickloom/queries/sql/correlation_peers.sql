-- uses: mid_returns
WITH pairs AS (
    SELECT own.symbol, other.symbol AS peer, count(*) AS n_minutes, corr(own.ret, other.ret) AS correlation
    FROM mid_returns own JOIN mid_returns other ON other.bucket_ms = own.bucket_ms AND other.symbol <> own.symbol
    GROUP BY own.symbol, other.symbol
    HAVING count(*) >= 5 AND stddev_pop(own.ret) > 1e-12 AND stddev_pop(other.ret) > 1e-12
)
SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS peer_rank,
    peer,
    n_minutes,
    correlation
FROM pairs
QUALIFY peer_rank <= 5
