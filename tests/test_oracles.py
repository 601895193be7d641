"""Each query with reference SQL equals that SQL, run by DuckDB over the
same tables, row for row."""

import os

import pytest

from fleetpulse.plans import corrections, readings_jobs, topic_jobs
from tests.compare import SQL_DIR, diff, duck, rows_of_duck, rows_of_spark, same

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _job(name):
    for module in (readings_jobs, topic_jobs, corrections):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_equals_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = _job(name)(spark, data_dir)
    cols, expected = rows_of_duck(duck(data_dir), (SQL_DIR / f"{name}.sql").read_text())
    got = rows_of_spark(df)
    assert df.columns == cols
    assert same(got, expected), diff(got, expected)
