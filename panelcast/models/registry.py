"""A versioned model registry with promotion and rollback."""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelcast.models.fitting import Model, is_saved
from panelcast.sources import files


class ModelRegistry:
    """A single-writer, file-based registry. Versions are never deleted, and changes are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def submit(self, model: Model) -> int:
        """Save a model under the next version number, without promoting it."""
        version = 1
        while is_saved(self._spark, self.path_of(version)):
            version += 1
        model.save(self._spark, self.path_of(version))
        return version

    def path_of(self, version: int) -> str:
        """Return a version's path, which can be used in ``blend.model_paths``."""
        return f"{self._path}/versions/{version}"

    def load(self, version: int) -> Model:
        """Load a saved version."""
        return Model.load(self._spark, self.path_of(version))

    def current(self) -> int | None:
        """Return the most recently promoted version, if any."""
        return next(reversed(self._promoted()), None)

    def promote(self, version: int) -> None:
        """Make a saved version current."""
        if not is_saved(self._spark, self.path_of(version)):
            raise FileNotFoundError(self.path_of(version))
        files.write_json(
            self._spark, f"{self._path}/promoted.json", [*self._promoted(), version]
        )

    def undo_promotion(self) -> None:
        """Roll back to the version that was current before the last promotion."""
        files.write_json(
            self._spark, f"{self._path}/promoted.json", self._promoted()[:-1]
        )

    def _promoted(self) -> list[int]:
        path = f"{self._path}/promoted.json"
        return (
            files.read_json(self._spark, path)
            if files.exists(self._spark, path)
            else []
        )
