-- uses: decoded_{feed}
SELECT '{feed}' AS feed, symbol, count(*) AS n_rows, min({id}) AS min_id, max({id}) AS max_id
FROM (SELECT DISTINCT {key} FROM decoded_{feed} WHERE {has_key})
GROUP BY symbol
