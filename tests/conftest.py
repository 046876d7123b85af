from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from hellometer.session import build_session
from hellometer.sources.tables import Table
from hellometer.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_tables
from tests.samples import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
        # Compilation and file listing dominate the run time on tiny inputs; these settings reduce that overhead.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Callable[[str], str]:
    """Return a function that maps a scale factor to the directory of its generated tables."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_warehouse(
        spark, tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    ).folder


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_warehouse(spark, tmp_path_factory.mktemp("empty")).folder


@pytest.fixture
def warehouse_of(spark, tmp_path) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from the given rows, in a new directory on each call."""
    counter = count()
    return lambda **tables: write_warehouse(
        spark, tmp_path / f"input-{next(counter)}", **tables
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that injects a failure just before a table's n-th publish and expects it to be raised."""

    @contextmanager
    def inject_failure(table_name: str, nth: int = 1) -> Iterator[None]:
        original_publish = Table.publish
        attempts = count(1)

        def publish_or_fail(table: Table, *args, **kwargs) -> None:
            if table.spec.name == table_name and next(attempts) == nth:
                raise RuntimeError("simulated stop")
            original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Table, "publish", publish_or_fail)
            yield

    return inject_failure
