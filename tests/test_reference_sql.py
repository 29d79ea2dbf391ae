"""Every job with reference SQL returns exactly the SQL's rows over the same export."""

import pytest

from fieldaudit import jobs, sql_oracles
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

ORACLES = sql_oracles.load()
SCALES = ["sf0.01", "odd"]


_CONS = {}


def con_for(data_dir, scale):
    if scale not in _CONS:
        _CONS[scale] = duck(f"{data_dir}/{scale}")
    return _CONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(name, scale, spark, data_dir):
    cols, expected = rows_of_sql(con_for(data_dir, scale), ORACLES[name])
    df = getattr(jobs, name)(spark, f"{data_dir}/{scale}")
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    assert_same(rows_of_spark(df, cols), expected)
