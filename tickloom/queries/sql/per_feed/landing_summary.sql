-- uses: decoded_{feed}
SELECT
    {log} AS log_name,
    coalesce(symbol, '') AS symbol,
    count(*) AS n_lines,
    round(min(recv_unix) * 1000)::BIGINT AS first_recv_ms,
    round(max(recv_unix) * 1000)::BIGINT AS last_recv_ms
FROM decoded_{feed}
GROUP BY 1, 2
