"""CSV exports: explicit schemas, strict dates, and only current exports' files opened."""

from datetime import date
from pathlib import Path

import pytest

from plancast.sources import jdbc
from plancast.sources.warehouse import Warehouse


def _write(folder: Path, name: str, text: str) -> str:
    path = folder / name
    path.write_text(text)
    return str(path)


def _plan_files(folder: Path, corrupt_superseded: bool = False, drop_current: bool = False) -> None:
    _write(folder, "plan_digest_B0.csv", '"B0","20231201100000","20240325","20240331","Easter"\n')
    _write(folder, "plan_digest_B1.csv", '"B1","20231215100000","20240325","20240331","Easter"\n')
    _write(folder, "plan_clusters_B1.csv", '"B1","0001","2","Small"\n')
    if not drop_current:
        _write(folder, "plan_sales_B1.csv", '"B1","20240331","30","0001","3.0000000000"\n')
    _write(folder, "plan_clusters_B0.csv", "not,a,valid,row,at,all\n" if corrupt_superseded else '"B0","0001","1","Large"\n')
    _write(folder, "plan_sales_B0.csv", "garbage\n" if corrupt_superseded else '"B0","20240331","30","0001","999"\n')


def test_jdbc_scan_needs_one_source(spark):
    with pytest.raises(ValueError):
        jdbc.jdbc_scan(spark, "jdbc:none", table="t", query="select 1")


def test_a_write_without_gathering_shuffles_no_rows(spark):
    store = Warehouse(spark)
    rows = spark.range(0, 8, 1, 4).selectExpr("id", "'a' AS part")
    for gather, files in ((True, 1), (False, 4)):
        folder = store.new_folder("numbers")
        assert store.write(folder, rows, ["part"], gather=gather) == {"rows": 8}
        assert len(spark.read.parquet(folder).inputFiles()) == files
