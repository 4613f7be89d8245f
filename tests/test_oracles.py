"""Every query with a fixed result matches an independent DuckDB formulation
(plain joins that build every row pair) on the clean and the odd tables."""

import pytest

from plancast import runs
from tests.oracle import SQL_DIR, assert_same_rows, duckdb_rows, oracle_names


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle_names())
def test_matches_oracle(spark, data_dir, name, table_set):
    folder = f"{data_dir}/{table_set}"
    result = runs.JOBS[name](spark, folder)
    expected = duckdb_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(result.collect(), expected, f"{name}@{table_set}")
