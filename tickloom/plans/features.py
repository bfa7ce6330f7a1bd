"""Build and export the labelled feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.feeds import BOOK_TICKER, DEPTH, TICKER, TRADE, Feed
from tickloom.operators.features import derive_features, feature_matrix, merge_features
from tickloom.operators.labels import BUCKET_START, HORIZON_S, horizon_mid, label_name
from tickloom.operators.series import snapshot_minute_series
from tickloom.plans.metrics import SUMMARIES, summary_table
from tickloom.runtime import snapshot
from tickloom.sources.dataset import Dataset
from tickloom.sources.export import FORMATS, FeatureExport
from tickloom.sources.warehouse import Warehouse


def _minute_summary(source: Dataset | Warehouse, feed: Feed) -> DataFrame:
    if isinstance(source, Warehouse):
        return summary_table(source, feed).read()
    return SUMMARIES[feed].compute(source.ticks(feed))


def _labelled_minutes(
    source: Dataset | Warehouse, horizon_s: int, anchor: str
) -> DataFrame:
    if (horizon_s, anchor) == (HORIZON_S, BUCKET_START):
        quotes = _minute_summary(source, BOOK_TICKER)
    else:
        quotes = horizon_mid(source.ticks(BOOK_TICKER), horizon_s, anchor)
    return merge_features(
        quotes, *(_minute_summary(source, feed) for feed in (TRADE, DEPTH, TICKER))
    )


def build_features(
    source: Dataset | Warehouse, horizon_s: int = HORIZON_S, anchor: str = BUCKET_START
) -> DataFrame:
    """Build the feature matrix from staged data or from a warehouse with up-to-date minute tables.

    A warehouse's minute tables are sufficient for the default label. A custom horizon or anchor
    requires rescanning the stored quotes.
    """
    return feature_matrix(
        _labelled_minutes(source, horizon_s, anchor), label_name(horizon_s)
    )


def observed_features(source: Dataset | Warehouse) -> DataFrame:
    """Return the features of the default matrix before imputation."""
    return snapshot(
        derive_features(
            *snapshot_minute_series(_labelled_minutes(source, HORIZON_S, BUCKET_START))
        )
    )


def export_features(
    source: Dataset | Warehouse,
    output_dir: str,
    horizon_s: int = HORIZON_S,
    anchor: str = BUCKET_START,
    formats: Sequence[str] = FORMATS,
) -> FeatureExport:
    """Build the feature matrix and write it to ``output_dir``, overwriting any existing export."""
    export = FeatureExport(source.spark, output_dir)
    export.write(build_features(source, horizon_s, anchor), horizon_s, formats)
    return export
