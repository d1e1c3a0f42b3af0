from __future__ import annotations

import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordertide.session import build_session
from ordertide.sources.inputs import SCHEMAS
from tests.odd_rows import edge_case_rows

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run on this subfolder of TEST_DATA_DIR as it is, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry each failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Tests run many short jobs, which are fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
            # Use a zone with daylight saving time to expose calculations that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> str:
    """Return a data directory containing the smallest test tables with edge-case rows appended."""
    root = Path(os.environ["TEST_DATA_DIR"])
    if tables_subdir := request.config.getoption("--tables", None):
        return str(root / tables_subdir)
    data_dir = tmp_path_factory.mktemp("data")
    edge_cases = edge_case_rows()
    for name in [*SCHEMAS, "orders"]:
        table = pq.read_table(root / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.schema.names, row)) for row in edge_cases.get(name, [])],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an unused output directory path that contains a space."""
    return str(tmp_path / "job output")
