-- uses: checked_lines_{feed}, landed_{feed}
SELECT
    '{feed}' AS feed,
    (SELECT count(*) FROM checked_lines_{feed}) AS n_lines,
    (SELECT count(*) FROM checked_lines_{feed} WHERE reason <> 'null_key') AS n_rejected,
    count(*) AS n_staged,
    coalesce(sum({null_cells}), 0)::BIGINT AS n_null_values
FROM landed_{feed}
