"""Every job with reference SQL returns exactly the rows DuckDB computes
from the same raw exports, on the sample and on the odd-rows export."""

from __future__ import annotations

import pytest

from slotlake.plans import jobs
from slotlake.reference_sql import reference_sql_by_job
from tests.conftest import _key, _norm, assert_same_rows, data_dir, rows_of
from tests.duck import duck_rows

CASES = sorted(reference_sql_by_job())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", CASES)
def test_job_matches_reference_sql(spark, job, folder):
    source = data_dir(folder)
    df = getattr(jobs, job)(spark, source)
    cols, expected = duck_rows(reference_sql_by_job()[job], source)
    assert df.columns == cols
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert_same_rows(rows_of(df), expected, job)
