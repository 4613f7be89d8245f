"""Report files for planners, on hand-worked rows."""

from decimal import Decimal

from plancast.jobs.publish import WRITERS, plan_files, publish_plan_reports
from plancast.sources.warehouse import Warehouse
from tests.golden import CLUSTERS, DIGEST, golden_tables, rows


def _files(spark, store: Warehouse) -> dict[str, str]:
    """Name and content of every published file."""
    (folder,) = {f.rsplit("/", 1)[0] for f in store.read("plan_reports").inputFiles()}
    return {r.path.rsplit("/", 1)[1]: r.content.decode() for r in spark.read.format("binaryFile").load(folder).collect()}


def test_one_file_per_current_plan(spark):
    store = Warehouse(spark)
    names = {("A", 1): 'Big "city",\nnorth', ("A", 2): "", ("B1", 1): None}
    clusters = [(pid, s, c, names.get((pid, s), name)) for pid, s, c, name in CLUSTERS]
    found = publish_plan_reports(golden_tables(spark, clusters=clusters), store)
    assert [f.simpleString() for f in found.schema] == [
        "file_name:string", "line:int", "plan_descr:string", "cluster_descr:string", "planned:decimal(31,2)",
        "forecast:bigint", "matched_planned:decimal(31,2)", "last_year:bigint",
    ]
    by_place = {(r.file_name, r.line): tuple(r)[2:] for r in found.collect()}
    # An empty name sorts first, a null one last and only in the last-year report.
    assert by_place == {
        ("A.csv", 1): ("Spring", "", Decimal("11.00"), 6, Decimal("11.00"), 1),
        ("A.csv", 2): ("Spring", 'Big "city",\nnorth', Decimal("18.01"), 17, Decimal("18.01"), 5),
        ("B1.csv", 1): ("Easter", None, None, None, Decimal("5.00"), 8),
    }
    files = _files(spark, store)
    header = "plan_descr,cluster_descr,planned,forecast,matched_planned,last_year\n"
    assert files["B1.csv"] == header + '"Easter",,,,5.00,8\n'
    assert files["A.csv"].startswith(header + '"Spring","",11.00,6,11.00,1\n"Spring","Big ""city"",\nnorth",18.01,')
    publish_plan_reports(golden_tables(spark, clusters=clusters), store)
    assert _files(spark, store) == files


def test_plans_no_longer_current_lose_their_file(spark):
    store = Warehouse(spark)
    publish_plan_reports(golden_tables(spark), store)
    assert set(_files(spark, store)) == {"A.csv", "B1.csv"}
    newer = [*DIGEST, ("A2", "20240101090000", "20240311", "20240324", "Spring")]
    left = publish_plan_reports(golden_tables(spark, digest=newer), store)
    assert rows(left, "file_name") == {("B1.csv",)} and set(_files(spark, store)) == {"B1.csv"}
    assert publish_plan_reports(golden_tables(spark, digest=[]), store).count() == 0


def test_many_tasks_share_the_files(spark):
    assert plan_files(golden_tables(spark)).rdd.getNumPartitions() == WRITERS
