"""File-based model registry shared by training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from clearway.models.fitted import FittedForest
from clearway.models.parallel import for_each
from clearway.models.tabular import TableForest, load_table_forests, build_model_tables
from clearway.operators.metrics import LABEL_COLUMNS
from clearway.sources.folders import Folder, NumberedParts, create_scratch_folder
from clearway.sources.tables import save_table, table_path

Model = FittedForest | TableForest
Models = dict[str, Model]


class ModelStore:
    """Stores models at ``<path>/<model name>/version=N``, with releases tracking current versions.

    Models saved together are published atomically in one release, so a scorer never loads a
    partially updated pair. Earlier versions are retained for rollback. ``path`` defaults to a
    scratch folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark)
        self._releases = NumberedParts(spark, f"{self.path}/releases", "release")

    def save(self, models: Models) -> None:
        """Save and release new versions of the given models, leaving other models unchanged."""

        def save_version(name: str) -> int:
            return self._versions(name).commit(
                lambda path: models[name].save(self.spark, path)
            )

        if models:
            self.release(for_each(self.spark, models, save_version))

    def release(self, versions: dict[str, int]) -> None:
        """Publish a release that makes the given saved versions current. Also used to roll back."""
        manifest = self.released_versions() | versions
        self._releases.commit(
            lambda path: self._version_list(path).write_json(manifest)
        )

    def released_versions(self) -> dict[str, int]:
        """Return the current version of each released model."""
        latest = self._releases.latest()
        return (
            {}
            if latest is None
            else self._version_list(self._releases.path(latest)).read_json()
        )

    def latest_versions(self) -> dict[str, int]:
        """Return the current severity and duration model versions, raising if either is missing."""
        versions = self.released_versions()
        for name in LABEL_COLUMNS:
            if name not in versions:
                raise FileNotFoundError(
                    f"No {name} model has been saved in {self.path}"
                )
        return {name: versions[name] for name in LABEL_COLUMNS}

    def load(self, versions: dict[str, int] | None = None) -> Models:
        """Load the given versions by model name, defaulting to both models' current versions."""
        versions = self.latest_versions() if versions is None else versions

        def load_version(name: str) -> Model:
            return load_model(
                self.spark, self._versions(name).path(versions[name]), name
            )

        return for_each(self.spark, versions, load_version)

    def _version_list(self, release_path: str) -> Folder:
        return Folder(self.spark, release_path).child("versions.json")

    def _versions(self, name: str) -> NumberedParts:
        return NumberedParts(self.spark, f"{self.path}/{name}", "version")


def load_model(spark: SparkSession, path: str, name: str) -> Model:
    """Load a model from a folder containing either a Spark ML pipeline or the two model tables."""
    if Folder(spark, table_path(path, "forest_nodes")).exists():
        return load_table_forests(spark, path)[name]
    return FittedForest.load(spark, path)


def export_models(
    spark: SparkSession, models: Models, folder: str | None
) -> dict[str, DataFrame]:
    """Export models for batch scoring, overwriting model_inputs and forest_nodes in ``folder``."""
    folder = folder or create_scratch_folder(spark)
    forests = for_each(spark, models, lambda name: models[name].as_tables(spark, name))
    tables = build_model_tables(spark, list(forests.values()))
    return {name: save_table(df, folder, name) for name, df in tables.items()}
