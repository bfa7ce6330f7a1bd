"""Export of the feature matrix to Parquet and CSV, with a JSON manifest for downstream consumers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

from tickloom.operators.labels import label_name
from tickloom.operators.series import MINUTE_KEY
from tickloom.runtime import (
    map_concurrently,
    snapshot_with_metrics,
    create_small_dataframe,
    temporary_snapshots,
)
from tickloom.sources.files import read_json, write_json
from tickloom.sources.landing import CSV_OPTIONS

MANIFEST_VERSION = 2
FORMATS = ("parquet", "csv")
# Spark types and their manifest dtype names; all other types are reported as string.
_DTYPES = ((IntegralType, "int64"), (FractionalType, "float64"), (BooleanType, "bool"))


def get_dtype_name(data_type: DataType) -> str:
    return next(
        (name for spark_type, name in _DTYPES if isinstance(data_type, spark_type)),
        "string",
    )


@dataclass(frozen=True)
class Manifest:
    version: int
    horizon_seconds: int
    index_cols: list[str]
    feature_cols: list[str]
    label_col: str
    dtypes: dict[str, str]
    row_count: int

    @classmethod
    def of(
        cls, matrix: DataFrame, horizon_s: int, n_rows: int | None = None
    ) -> "Manifest":
        """Build a manifest from the feature matrix's schema, counting its rows unless ``n_rows`` is provided."""
        label_col = label_name(horizon_s)
        feature_cols = [
            name for name in matrix.columns if name not in (*MINUTE_KEY, label_col)
        ]
        dtypes = {field.name: get_dtype_name(field.dataType) for field in matrix.schema}
        n_rows = matrix.count() if n_rows is None else n_rows
        return cls(
            MANIFEST_VERSION,
            horizon_s,
            list(MINUTE_KEY),
            feature_cols,
            label_col,
            dtypes,
            n_rows,
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature matrix column, in schema order, with its role and dtype."""
        roles = dict.fromkeys(self.index_cols, "index") | dict.fromkeys(
            self.feature_cols, "feature"
        )
        rows = [
            (
                position,
                name,
                roles.get(name, "label"),
                dtype,
                self.version,
                self.horizon_seconds,
                self.row_count,
            )
            for position, (name, dtype) in enumerate(self.dtypes.items(), start=1)
        ]
        schema = "position int, column_name string, role string, dtype string, version int, horizon_seconds int"
        return create_small_dataframe(spark, rows, f"{schema}, row_count bigint")

    def check(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if any feature column is missing or its dtype differs from the manifest."""
        actual_dtypes = {
            field.name: get_dtype_name(field.dataType) for field in df.schema
        }
        mismatches = [
            f"{name} is {actual_dtypes.get(name, 'missing')}, expected {self.dtypes[name]}"
            for name in self.feature_cols
            if actual_dtypes.get(name) != self.dtypes[name]
        ]
        if mismatches:
            raise ValueError(
                f"The features do not match the manifest: {'; '.join(mismatches)}."
            )


@dataclass(frozen=True)
class FeatureExport:
    """A folder with ``features.parquet``, ``features.csv`` and ``feature_schema.json``."""

    spark: SparkSession
    folder: str

    def write(
        self, matrix: DataFrame, horizon_s: int, formats: Sequence[str] = FORMATS
    ) -> Manifest:
        """Overwrite the export, sorted by symbol and minute across its part files. The manifest is written last."""

        def write_as(file_format: str) -> None:
            writer = sorted_df.write.mode("overwrite").options(
                **(CSV_OPTIONS if file_format == "csv" else {})
            )
            writer.save(f"{self.folder}/features.{file_format}", file_format)

        with temporary_snapshots():
            sorted_df, (n_rows,) = snapshot_with_metrics(
                matrix.orderBy(*MINUTE_KEY), F.count("*")
            )
            map_concurrently(self.spark, write_as, formats)
        manifest = Manifest.of(matrix, horizon_s, n_rows)
        write_json(self.spark, f"{self.folder}/feature_schema.json", asdict(manifest))
        return manifest

    def matrix(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/features.parquet")

    def manifest(self) -> Manifest:
        return Manifest(**read_json(self.spark, f"{self.folder}/feature_schema.json"))
