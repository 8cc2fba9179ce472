import collections
import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01, sf0.1 and odd.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallystream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallystream-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tallystream-test-")


def tables(name: str) -> str:
    return os.path.join(DATA_DIR, name)


_DUCK = {}


def duck(name: str):
    if name not in _DUCK:
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        folder = tables(name)
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
        _DUCK[name] = con
    return _DUCK[name]


def norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return v


def as_bag(df):
    return collections.Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


def assert_matches_sql(df, con, sql):
    res = con.sql(sql)
    assert df.columns == res.columns
    expected = collections.Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    got = as_bag(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
