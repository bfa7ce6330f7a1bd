-- uses: labelled_minutes, forward_labelled_minutes
SELECT
    symbol,
    behind.src_ts_ms <= bucket_ms + 30000 AS stale,
    behind.direction AS default_label,
    ahead.direction AS forward_label,
    count(*) AS n_minutes
FROM labelled_minutes behind JOIN forward_labelled_minutes ahead USING (symbol, bucket_ms)
GROUP BY ALL
