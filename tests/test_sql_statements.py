"""Every job with a SQL statement returns the same rows as DuckDB over the same tables."""

import pytest

from courierflow.plans import sql
from courierflow.plans.catalog import JOBS
from tests.helpers import assert_same_rows, duck, tables_dir

NAMES = [n for n in sql.available() if n in JOBS]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    df = JOBS[name](spark, tables)
    assert_same_rows(df, duck(tables), sql.load(name))
