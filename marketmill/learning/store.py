"""Persist fitted pipelines for scoring in later runs."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from marketmill.sources.folders import Folder


class ModelStore:
    """Versioned storage for one model. A version becomes visible only once fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def save(self, model: PipelineModel) -> None:
        """Save ``model`` as a new version."""
        staging_dir = self._root / f"pending-{uuid.uuid4().hex}"
        model.save(staging_dir.uri)
        staging_dir.rename(self._version(self._newest() + 1))

    def load(self) -> PipelineModel:
        """Load the latest version."""
        return PipelineModel.load(self._version(self._newest()).uri)

    def _newest(self) -> int:
        names = self._root.names("version-")
        return int(names[-1].removeprefix("version-")) if names else 0

    def _version(self, version: int) -> Folder:
        return self._root / f"version-{version:08d}"
