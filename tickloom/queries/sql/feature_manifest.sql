-- uses: feature_names, labelled_minutes
SELECT position::INT AS position, column_name, role, dtype, 2 AS version, 30 AS horizon_seconds,
    (SELECT count(*) FROM labelled_minutes) AS row_count
FROM (
    VALUES
        (1, 'symbol', 'index', 'string'),
        (2, 'bucket_ms', 'index', 'int64'),
        (33, 'direction_next_30s', 'label', 'int64')
    UNION ALL
    SELECT place + 2, feature, 'feature', if(feature = 'quote_staleness_ms', 'int64', 'float64') FROM feature_names
) AS listed(position, column_name, role, dtype)
