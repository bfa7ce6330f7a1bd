-- uses: forward_feature_matrix, feature_names
WITH stacked AS (
    FROM (SELECT COLUMNS(* EXCLUDE (symbol, bucket_ms))::DOUBLE FROM forward_feature_matrix)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (direction_next_30s))))
), profiles AS (
    SELECT
        feature,
        count(x) AS n_values,
        avg(x) AS mean,
        stddev_pop(x) AS deviation,
        min(x) AS min_value,
        max(x) AS max_value,
        if(count(DISTINCT x) > 1 AND count(DISTINCT direction_next_30s) > 1, corr(x, direction_next_30s), NULL)
            AS correlation
    FROM feature_names LEFT JOIN stacked USING (feature)
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS signal_rank
FROM profiles
