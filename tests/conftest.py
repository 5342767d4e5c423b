import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from jobatlas.operators import skew
from jobatlas.plans.workspace import Workspace
from jobatlas.session import build_session
from jobatlas.sources import files
from tests import hostile


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def hot_keys(spark, monkeypatch):
    """Force small inputs through the large-table code paths: shuffle joins, salting and multiple range partitions."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 3)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def dirty_dir(data_root) -> str:
    """Return the medium dataset's path, preferring the variant with extra nulls and duplicates if available."""
    dirty_path = data_root / "odd"
    return str(dirty_path if dirty_path.exists() else data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hostile")
    hostile.write_tables(data_dir, seed=int(os.environ.get("TEST_SEED", "1")))
    return str(data_dir)


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def calls_of(monkeypatch):
    """Spy on a module function, appending ``capture(result, *args)`` to the returned list on each call."""

    def spy(module, name, capture=lambda result, *args: None):
        original, calls = getattr(module, name), []

        def wrapper(*args):
            result = original(*args)
            calls.append(capture(result, *args))
            return result

        monkeypatch.setattr(module, name, wrapper)
        return calls

    return spy


@pytest.fixture
def crash_after(monkeypatch):
    """Return a context manager that simulates a job crash right after a write to the given output completes."""

    @contextmanager
    def inject_crash(output):
        original_touch = files.touch

        def touch_and_crash(spark, path):
            original_touch(spark, path)
            if path.startswith(f"{output.path}/"):
                raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(files, "touch", touch_and_crash)
            yield

    return inject_crash
