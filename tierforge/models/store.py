"""Train/test splitting and persistence of fitted models and their evaluation metrics."""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def fold(is_labelled: Column, is_before_cutoff: Column) -> Column:
    """Split labelled rows by time into train (before the cutoff) and test, and mark the rest as unlabelled."""
    return (
        F.when(is_labelled & is_before_cutoff, TRAIN)
        .when(is_labelled, TEST)
        .otherwise(UNLABELLED)
    )


class ModelStore:
    """Stores the current version of a named model in a layer. Earlier versions are not deleted."""

    def __init__(self, layer: Layer, name: str):
        self._layer = layer.create()
        self._name = name

    def save(self, settings: dict) -> None:
        """Overwrite the model's current settings: its weights or their path, plus any metadata needed for scoring."""
        self._layer.table(self._name).replace(
            create_local_dataframe(
                self._layer.spark, [(json.dumps(settings),)], "settings string"
            )
        )

    def load(self) -> dict:
        return json.loads(self._layer.read(self._name).first().settings)

    def new_path(self) -> str:
        """Return a unique path for saving an MLlib model."""
        return f"{self._layer.path}/_models/{self._name}-{uuid.uuid4().hex[:12]}"

    def report(self, metrics_df: DataFrame) -> None:
        """Save and log a single row of test set metrics."""
        self._layer.table(f"{self._name}_quality").replace(metrics_df)
        log.info("%s: %s", self._name, self.quality())

    def quality(self) -> dict:
        return self._layer.read(f"{self._name}_quality").first().asDict()
