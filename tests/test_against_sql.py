"""Every query that has a SQL statement of its result gives the same rows as DuckDB."""

import os

import duckdb
import pytest

from retailbooks import jobs
from retailbooks.sources.schemas import SCHEMAS
from retailbooks.sql import oracle_statements

from .compare import assert_same

STATEMENTS = oracle_statements()


# sf0.01 is a scaled sample; "odd" is a small copy with nulls, repeated rows and repeated keys.
DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(name, spark, dataset):
    folder, duck = dataset
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck.execute(STATEMENTS[name]).df()
    assert_same(got, want, name)
