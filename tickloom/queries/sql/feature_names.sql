SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (
    SELECT [
        'n_trades', 'qty_sum', 'vwap', 'imb', 'spread', 'mid', 'vol5m', 'last_price', 'spread_bp', 'd_spread_bp',
        'quote_staleness_ms', 'ret_1m', 'ret_2m', 'ret_5m', 'rv_3m', 'rv_10m', 'taker_imb', 'taker_qty_tot',
        'taker_qty_z_30', 'depth_imb_top1', 'microprice_premium_bp', 'vwap_premium_bp', 'd_imb_1m', 'imb_z_30',
        'spread_z_30', 'qty_sum_z_30', 'min_sin', 'min_cos', 'hour_sin', 'hour_cos'
    ] AS names -- The exported feature columns, in order.
)
