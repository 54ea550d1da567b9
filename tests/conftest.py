import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("logloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="logloom-test-")


def java_double(x: float) -> str:
    """Java's rendering of a double, for expected report text."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    r = repr(float(x))
    mant, _, exp = r.partition("e")
    digits = mant.replace("-", "").replace(".", "")
    if 1e-3 <= abs(x) < 1e7:
        if exp:
            from decimal import Decimal

            r = format(Decimal(r), "f")
        return r if "." in r else r + ".0"
    from decimal import Decimal

    sign, ds, e = Decimal(r).as_tuple()
    ds = "".join(map(str, ds)).rstrip("0") or "0"
    e10 = len(Decimal(r).as_tuple().digits) + e - 1
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e10)
