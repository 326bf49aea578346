"""Shared fixtures: one local Spark session, the table folders and DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import pytest

from cartflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "cartflow-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.ui.showConsoleProgress": "false",
              "spark.checkpoint.dir": str(checkpoints)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalized(row) -> tuple:
    """A row with floats rounded, NaN named, decimals as floats and
    timestamps without zone, so Spark and DuckDB rows compare equal."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else round(v, 4))
        elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            out.append(v.replace(tzinfo=None))
        elif hasattr(v, "as_tuple"):
            out.append(round(float(v), 4))
        elif isinstance(v, (bytes, bytearray)):
            out.append(bytes(v))
        else:
            out.append(v)
    return tuple(out)


def assert_same_rows(actual, expected) -> None:
    a = Counter(normalized(tuple(r)) for r in actual)
    b = Counter(normalized(tuple(r)) for r in expected)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}")
