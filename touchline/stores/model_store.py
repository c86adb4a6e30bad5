"""Model and scaler persistence. Parameters are stored as plain Parquet data, which is portable and safe to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.errors import MissingModelError
from touchline.learning.model import Classifier
from touchline.learning.scaling import DatasetProfile
from touchline.sources import files
from touchline.sources.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    struct,
)
from touchline.sources.tables import read_table_at, create_small_dataframe
from touchline.stores.named_table import NamePartitionedTable, Names

# The baseline logistic model, the neural network, and the logistic model tuned by genetic search.
BASELINE_MODEL, NETWORK_MODEL, TUNED_MODEL = GLOBAL_MODELS = ("logreg", "mlp", "ga")
# Display names, in the same order as `GLOBAL_MODELS`.
DISPLAY_NAMES = ("Logistic Regression (Baseline)", "MLP (Tuned)", "GA Classifier")


class ModelStore:
    """Stores each model and its scaler in a single row, so they are always replaced together."""

    def __init__(
        self, spark: SparkSession, path: str, shared_folders: int | None = None
    ) -> None:
        self._spark, self._path = spark, path
        self._rows = NamePartitionedTable(
            spark, path, TABLE_SCHEMAS["saved_models"], shared_folders=shared_folders
        )

    def save(self, name: str, model: Classifier) -> None:
        self.save_all(
            create_small_dataframe(
                self._spark, [model.to_record(name)], self._rows.schema
            )
        )

    def save_all(self, models_df: DataFrame, names: Names = ()) -> None:
        """Upsert models by name, and delete any listed in `names` that are absent from `models_df`."""
        self._rows.replace(models_df, names)

    def clear(self, *names: str) -> None:
        self._rows.clear(*names)

    def table(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            raise MissingModelError(
                f"There is no model store at {self._path}; train and store the models first"
            )
        return read_table_at(self._spark, self._path, "saved_models").select(
            *self._rows.schema.names
        )

    def load(self, name: str) -> Classifier:
        return self.load_each(name)[name]

    def load_each(self, *names: str) -> dict[str, Classifier]:
        rows = []
        if files.exists(self._spark, self._path):
            rows = self.table().filter(F.col("model_name").isin(*names)).collect()
        rows_by_name = {row["model_name"]: row for row in rows}
        if missing_names := [name for name in names if name not in rows_by_name]:
            raise MissingModelError(
                f"The model store at {self._path} has no model named {', '.join(missing_names)}"
            )
        return {name: self._as_model(rows_by_name[name]) for name in names}

    def checked_table(self) -> DataFrame:
        """Return all models, raising `MissingModelError` if any has no scaler."""
        models_df = self.table()
        if (
            invalid_row := models_df.filter(
                "feature_mean IS NULL OR feature_scale IS NULL"
            )
            .select("model_name")
            .first()
        ):
            raise self._no_scaler(invalid_row["model_name"])
        return models_df

    def _as_model(self, row: Row) -> Classifier:
        if row["feature_mean"] is None or row["feature_scale"] is None:
            raise self._no_scaler(row["model_name"])
        return Classifier.from_record(row)

    def _no_scaler(self, name: str) -> MissingModelError:
        return MissingModelError(f"The model {name} at {self._path} has no scaler")


class ScalerStore:
    """Stores standalone scalers for downstream preprocessing, with one row per scaler name and feature."""

    SCHEMA = struct(
        scaler_name=STRING,
        feature_no=INT,
        feature_name=STRING,
        row_count=LONG,
        feature_mean=DOUBLE,
        feature_scale=DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = NamePartitionedTable(spark, path, self.SCHEMA, "scaler_name")

    def save(self, name: str, profile: DatasetProfile) -> None:
        scaler = profile.scaler()
        records = (
            (
                name,
                index + 1,
                feature,
                profile.rows,
                scaler.mean[index],
                scaler.scale[index],
            )
            for index, feature in enumerate(FEATURES)
        )
        self._rows.replace(
            create_small_dataframe(self._rows.spark, records, self.SCHEMA)
        )

    def read(self, *names: str) -> DataFrame:
        return self._rows.read(names)

    def require(self, name: str) -> None:
        if self.read(name).count() != len(FEATURES):
            raise MissingModelError(
                f"There is no stored scaler named {name} at {self._rows.path}"
            )

    def clear(self, *names: str) -> None:
        self._rows.clear(*names)
