import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers inherit the environment of the JVM started by the fixture.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from tenantwise.session import build_session

    session = build_session("local[4]", 4, app_name="tenantwise-tests",
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def raw(spark, name, rows):
    """A raw table from tuples in its declared column order."""
    from tenantwise.sources.schemas import RAW_SCHEMAS

    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def warehouse(spark, **tables):
    """A warehouse over small raw tables built by a test; absent tables are empty."""
    from tenantwise.plans.warehouse import Warehouse

    return Warehouse(spark, tables={k: raw(spark, k, v) for k, v in tables.items()})
