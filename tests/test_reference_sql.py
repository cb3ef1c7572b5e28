"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from fitspark import jobs, sql
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

TABLES = [
    "workouts", "route_points", "sheet_rows", "csv_files", "csv_rows",
    "processed_files", "probes", "workout_requests", "payloads",
]


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = job_for(name)(spark, folder)
    expected, cols = duckdb_rows(folder, sql.text(name), TABLES)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
