"""Reference SQL (DuckDB dialect) for the queries, defined over views named after the dataset's tables.

The statements in ``sql/`` favour clarity over performance, and the tests compare the Spark results against
them. A first line of ``-- uses: a, b`` declares the other definitions that a statement reads as tables.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

from tickloom.feeds import DEPTH, FEEDS, Feed

# Maps each query name to its SQL definition. Queries with approximate or model-fitted results have none.
QUERY_DEFINITIONS = {
    "decode_trades": "decoded_trade",
    "decode_agg_trades": "decoded_agg_trade",
    "decode_klines": "decoded_klines",
    "decode_tickers": "decoded_ticker",
    "decode_book_tickers": "decoded_book_ticker",
    "decode_depth_levels": "decoded_depth",
    "triage_frames": "frame_outcomes",
    "capture_frames_to_landing": "landing_summary",
    "read_landing_trades": "landed_trade",
    "read_landing_depth": "landed_depth",
    "quarantine_landing_lines": "quarantined_lines",
    "stage_landing_logs": "staging_report",
    "load_staged_feeds": "load_report",
    "load_depth": "keyed_depth",
    "store_quotes_by_day": "quotes_by_day",
    "merge_landing_into_tables": "merge_report",
    "refresh_metrics_from_landing": "refreshed_features_minute",
    "publish_catalog_tables": "inventory_by_state",
    "backfill_trades": "backfilled_trades",
    "minute_trades": "minute_trades",
    "taker_flow": "taker_flow",
    "minute_spreads": "minute_spreads",
    "book_imbalance": "book_imbalance",
    "rolling_vol_5m": "rolling_vol_5m",
    "build_minute_metrics": "features_minute",
    "impute_minute_metrics": "imputed_minute_metrics",
    "direction_labels": "direction_labels",
    "forward_labels": "forward_labels",
    "label_leakage_audit": "label_leakage",
    "build_feature_matrix": "feature_matrix",
    "build_forward_feature_matrix": "forward_feature_matrix",
    "feature_manifest": "feature_manifest",
    "frames_to_feature_matrix": "frame_feature_matrix",
    "spread_features": "spread_features",
    "top_of_book_features": "top_of_book_features",
    "return_features": "return_features",
    "trade_features": "trade_features",
    "volume_zscores": "volume_zscores",
    "imbalance_features": "imbalance_features",
    "redelivery_report": "redeliveries",
    "trade_id_gaps": "trade_id_gaps",
    "depth_sequence_gaps": "depth_sequence_gaps",
    "capture_sessions": "capture_sessions",
    "minute_coverage": "minute_coverage",
    "crossed_quote_episodes": "crossed_quote_episodes",
    "final_candles": "final_candles",
    "reconcile_candle_intervals": "candles_against_candles",
    "reconcile_candles_with_trades": "candles_against_trades",
    "reconcile_agg_trades": "aggregates_against_trades",
    "reconcile_book_with_quotes": "book_against_quotes",
    "trade_bars": "trade_bars",
    "dense_minute_grid": "dense_minute_grid",
    "time_weighted_spread": "time_weighted_spread",
    "daily_symbol_summary": "daily_symbol_summary",
    "trades_with_quotes": "trades_with_quotes",
    "trade_markouts": "trade_markouts",
    "order_flow_imbalance": "order_flow_imbalance",
    "flow_price_impact": "flow_price_impact",
    "order_book_snapshots": "order_book_snapshots",
    "return_correlation_peers": "correlation_peers",
    "ewma_volatility": "ewma_volatility",
    "feature_signal_ranking": "signal_ranking",
    "stream_frames_to_tables": "frame_keys",
    "stream_minute_trades": "trade_totals",
    "stream_minute_spreads": "closing_quotes",
    "stream_book_imbalance": "book_imbalance",
    "stream_rolling_vol": "rolling_vol_5m",
    "stream_features_minute": "frame_features_minute",
    "stream_feature_rows": "frame_feature_rows",
    "stream_latest_quotes": "latest_quotes",
    "stream_forward_labels": "forward_labels_30s",
    "stream_quote_silences": "quote_silences",
}

# Variants reuse a base definition and override some of its dependencies.
_FROM_FRAMES = {f"arrived_{feed.name}": f"decoded_{feed.name}" for feed in FEEDS}
_AFTER_MERGE = {f"arrived_{feed.name}": f"merged_{feed.name}" for feed in FEEDS}
VARIANTS = {
    "forward_feature_matrix": (
        "feature_matrix",
        {"labelled_minutes": "forward_labelled_minutes"},
    ),
    "frame_feature_matrix": ("feature_matrix", _FROM_FRAMES),
    "frame_feature_rows": ("feature_rows", _FROM_FRAMES),
    "frame_features_minute": ("features_minute", _FROM_FRAMES),
    "frame_forward_labels": ("forward_labels_30s", _FROM_FRAMES),
    "merged_features_minute": ("features_minute", _AFTER_MERGE),
    "merged_table_inventory": ("table_inventory", _AFTER_MERGE),
}

# SQL templates for casting text to each column type.
TEXT_TO_TYPE_SQL = {
    "string": "nullif({0}, '')",
    "bigint": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END",
    "double": "CASE WHEN isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}

_SQL_FOLDER = files(__package__) / "sql"


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return with_dependency_ctes(f"-- uses: {name}\nFROM {name}")


def with_dependency_ctes(
    statement: str, overrides: dict[str, str] | None = None
) -> str:
    """Prepend the statement's transitive dependencies as CTEs, in topological order."""
    sql_by_name = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in sql_by_name:
            sql_by_name[name] = _load_sql((overrides or {}).get(name, name))
            pending += _parse_dependencies(sql_by_name[name])
    cte_order = TopologicalSorter(
        {name: _parse_dependencies(sql) for name, sql in sql_by_name.items()}
    ).static_order()
    ctes = ",\n".join(f"{name} AS (\n{sql_by_name[name]}\n)" for name in cte_order)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _parse_dependencies(statement: str) -> list[str]:
    first_line = statement.partition("\n")[0]
    return (
        first_line.removeprefix("-- uses: ").split(", ")
        if first_line.startswith("-- uses: ")
        else []
    )


def _load_sql(name: str) -> str:
    """Load SQL from a variant, a file, or a ``per_feed`` template for all feeds or one (e.g. ``keyed_trade``)."""
    if name in VARIANTS:
        base_name, overrides = VARIANTS[name]
        return with_dependency_ctes(_load_sql(base_name), overrides)
    if (_SQL_FOLDER / f"{name}.sql").is_file():
        return (_SQL_FOLDER / f"{name}.sql").read_text()
    if (_SQL_FOLDER / "per_feed" / f"{name}.sql").is_file():
        dependencies = [f"{name}_{feed.name}" for feed in FEEDS]
        return f"-- uses: {', '.join(dependencies)}\n" + " UNION ALL ".join(
            f"FROM {dependency}" for dependency in dependencies
        )
    for feed in FEEDS:
        template = (
            _SQL_FOLDER / "per_feed" / f"{name.removesuffix('_' + feed.name)}.sql"
        )
        if template.is_file():
            return template.read_text().format(**_placeholders(feed))
    raise KeyError(f"There is no SQL definition named {name!r}.")


def _placeholders(feed: Feed) -> dict[str, object]:
    def build_casts(source_exprs: list[str]) -> str:
        field_exprs = zip(feed.fields, source_exprs)
        return ", ".join(
            f"{TEXT_TO_TYPE_SQL[field.type].format(expr)} AS {field.name}"
            for field, expr in field_exprs
        )

    double_cols = [field.name for field in feed.fields if field.type == "double"]
    return {
        "feed": feed.name,
        "key": ", ".join(feed.key),
        "id": feed.id_column,
        "payload": ", ".join(field.name for field in feed.payload),
        "n_columns": len(feed.fields),
        "logs": list(feed.logs),
        "log": "'events_' || side || 's'" if feed is DEPTH else f"'{feed.logs[0]}'",
        "messages": "frame_levels" if feed is DEPTH else "routed_frames",
        "has_key": " AND ".join(f"{name} IS NOT NULL" for name in feed.key),
        "has_side": (
            "coalesce(side IN ('bid', 'ask'), false)" if feed is DEPTH else "true"
        ),
        "finite": ", ".join(
            f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
            for name in double_cols
        ),
        "null_cells": " + ".join(f"({name} IS NULL)::INT" for name in feed.columns),
        "from_json": build_casts(
            [
                f"(data ->> '$.{key}')" if key else f"level_{name}"
                for name, _, key in feed.payload
            ]
        ),
        "from_csv": build_casts(
            [f"fields[{position + 1}]" for position in range(len(feed.fields))]
        ),
    }
