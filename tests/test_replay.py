"""Late cluster files and the load history, on hand-worked rows."""

from plancast.jobs.audit import AUDIT, load_audit
from plancast.sources.warehouse import Warehouse
from tests.golden import CLUSTERS, DIGEST, golden_tables, rows


def test_history_keeps_every_load(spark, work_dir):
    store = Warehouse(spark)
    load_audit(spark, golden_tables(spark), store, "first")
    second = load_audit(spark, golden_tables(spark, digest=DIGEST[:1], clusters=CLUSTERS[:2]), store, "second")
    written = lambda run: rows(
        store.read(AUDIT).where(f"run_id = '{run}' and check = 'load' and metric = 'rows_written'"), "table_name", "value"
    )
    assert written("first") == {("plandigest", "3"), ("plandate", "28"), ("plancluster", "5"), ("plansales", "7"), ("forecast", "5"), ("sales", "7")}
    assert written("second") == {("plandigest", "1"), ("plandate", "14"), ("plancluster", "2"), ("plansales", "4"), ("forecast", "5"), ("sales", "7")}
    assert rows(second, "run_id") == {("second",)}
    assert rows(second.where("check = 'dates' and table_name = 'forecast' and metric = 'first_date'"), "value") == {("2024-03-17",)}
