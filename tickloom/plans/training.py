"""Train and save the direction model, and score new minutes with the saved model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.direction import SCORES, DirectionModel, score_with
from tickloom.models.evaluation import split_by_time
from tickloom.operators.series import MINUTE_KEY
from tickloom.sources.export import Manifest
from tickloom.sources.files import exists, read_json, write_json
from tickloom.sources.tables import MinuteTable
from tickloom.sources.warehouse import Warehouse

SCORE_SCHEMA = (
    "mid double, p_down double, p_flat double, p_up double, predicted tinyint"
)


@dataclass(frozen=True)
class ModelFolder:
    """``model.json``, and as ``feature_schema.json`` the manifest of the matrix that it was trained on."""

    spark: SparkSession
    folder: str

    def fit(self, train_df: DataFrame, manifest: Manifest) -> DirectionModel | None:
        """Fit and save a model using the manifest's features and label. Nothing is saved if the input is empty."""
        manifest.check(train_df)
        model = DirectionModel.fit(train_df, manifest.feature_cols, manifest.label_col)
        if model is not None:
            self.save(model, manifest)
        return model

    def save(self, model: DirectionModel, manifest: Manifest) -> None:
        write_json(self.spark, f"{self.folder}/feature_schema.json", asdict(manifest))
        write_json(self.spark, f"{self.folder}/model.json", asdict(model))

    def has_model(self) -> bool:
        return exists(self.spark, f"{self.folder}/model.json")

    def manifest(self) -> Manifest:
        return Manifest(**read_json(self.spark, f"{self.folder}/feature_schema.json"))

    def load_for(self, df: DataFrame) -> DirectionModel:
        """Load the saved model after validating the feature columns and types of ``df`` against the training schema."""
        if not self.has_model():
            raise FileNotFoundError(f"There is no trained model in {self.folder}.")
        self.manifest().check(df)
        return DirectionModel.from_document(
            read_json(self.spark, f"{self.folder}/model.json")
        )


def train_direction_model(
    matrix: DataFrame,
    manifest: Manifest,
    models: ModelFolder,
    training_percent: int = 70,
) -> DataFrame:
    """Split the matrix chronologically, fit and save a model, and return its predictions on the holdout set."""
    train_df, holdout_df = split_by_time(matrix, training_percent)
    return score_with(models.fit(train_df, manifest), holdout_df).select(
        *MINUTE_KEY, manifest.label_col, *SCORES
    )


def scores_table(warehouse: Warehouse) -> MinuteTable:
    return warehouse.minute_table("direction_scores", SCORE_SCHEMA)


def score_matrix(
    matrix: DataFrame, models: ModelFolder, target_table: MinuteTable
) -> None:
    """Score every row of a feature matrix with the saved model and upsert the results."""
    target_table.upsert(models.load_for(matrix).score(matrix))
