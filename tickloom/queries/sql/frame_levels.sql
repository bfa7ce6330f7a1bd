-- uses: routed_frames
WITH levels AS (
    SELECT *, 'bid' AS level_side, unnest(data -> '$.b[*]') AS level FROM routed_frames
    UNION ALL
    SELECT *, 'ask', unnest(data -> '$.a[*]') FROM routed_frames
)
SELECT *, level ->> 0 AS level_price, level ->> 1 AS level_qty FROM levels WHERE json_array_length(level) = 2
