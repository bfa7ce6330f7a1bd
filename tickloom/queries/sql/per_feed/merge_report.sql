-- uses: keyed_{feed}, landed_{feed}
WITH new_keys AS (SELECT {key} FROM landed_{feed} WHERE {has_key} EXCEPT SELECT {key} FROM keyed_{feed})
SELECT *, n_before + n_inserted AS n_after
FROM (
    SELECT
        '{feed}' AS feed,
        (SELECT count(*) FROM keyed_{feed}) AS n_before,
        (SELECT count(*) FROM landed_{feed}) AS n_batch,
        (SELECT count(*) FROM landed_{feed} WHERE NOT ({has_key})) AS n_null_key,
        (SELECT count(*) FROM landed_{feed} SEMI JOIN keyed_{feed} USING ({key})) AS n_known,
        (SELECT count(*) FROM new_keys) AS n_inserted
)
