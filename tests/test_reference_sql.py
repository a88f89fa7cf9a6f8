"""Every job that has reference SQL returns the same rows as DuckDB does
for it, on a sample and on a sample with NULLs, repeats and repeated keys."""

import pytest

from starmart import jobs
from starmart.plans import reference_sql
from tests.compare import duckdb_rows, rows
from tests.conftest import data_dir

NAMES = sorted(reference_sql.ALL)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, sample):
    folder = data_dir(sample)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.ALL[name])
    assert df.columns == cols
    assert rows(df) == expected
