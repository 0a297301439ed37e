from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tierforge import Layer, build_session
from tierforge.operators.skew import MIN_SLICE_ROWS
from tierforge.session import overridden
from tierforge.sources.frames import create_local_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def new_layer(spark: SparkSession, tmp_path) -> Callable[[str], Layer]:
    return lambda name: Layer(spark, str(tmp_path / name))


@pytest.fixture
def layer(new_layer: Callable[[str], Layer]) -> Layer:
    return new_layer("layer")


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot keys, so small inputs exercise the skew-handling code paths."""
    with overridden(spark, {MIN_SLICE_ROWS: "1"}):
        yield
