-- uses: table_inventory, merged_table_inventory
SELECT unnest(['loaded', 'held']) AS state, * FROM table_inventory
UNION ALL
SELECT unnest(['merged', 'compacted']), * FROM merged_table_inventory
