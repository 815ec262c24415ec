import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from cosmoseg.session import build_session

RAW = ["listing_pages", "product_pages", "products", "review_detail", "profiles"]


def data_dir(name: str) -> str:
    """A data set folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cosmoseg-tests-")
    session = build_session(
        "local[4]", app_name="cosmoseg-tests", shuffle_partitions=4,
        extra={"spark.cosmoseg.store.dir": os.path.join(scratch, "store"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in list(v))
    return v


def rows_of(pdf: pd.DataFrame) -> list:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(repr(_norm_value(v)) for v in rec))
    return sorted(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    if columns is not None:
        assert list(got.columns) == columns
    expected = expected[list(got.columns)]
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only ours {sorted(sa - sb)[:3]}; "
                             f"only expected {sorted(sb - sa)[:3]}")
