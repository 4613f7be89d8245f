"""A watched export folder: files of made-up exports arrive one by one, in several orders."""

import os

import pytest

from plancast.jobs.merge import ROWS
from plancast.sources.warehouse import Warehouse
from plancast.streaming.watch import CLUSTERS, watch_export_folder
from tests.golden import rows

#: Export N follows O; M is newer still, but its clusters never arrive.
FILES = {
    "plan_digest_O": "O,20240101000000,20240101,20240331,Plan", "plan_clusters_O": "O,1,1,x", "plan_sales_O": "O,20240107,1,1,5.5",
    "plan_digest_N": "N,20240102000000,20240101,20240331,Plan", "plan_clusters_N": "N,1,2,y",
    "plan_sales_N": "N,20240107,1,1,1.25\nN,20240107,1,1,1.25",
    "plan_digest_M": "M,20240103000000,20240101,20240331,Plan", "plan_sales_M": "M,20240107,1,1,9",
    "notes": "not an export",
}
OLD = ["plan_digest_O", "plan_clusters_O", "plan_sales_O"]
NEW = ["plan_sales_N", "plan_digest_N", "plan_clusters_N"]
REST = ["plan_digest_M", "notes", "plan_sales_M"]


@pytest.mark.parametrize("arrivals", [[OLD, NEW + REST], [REST + NEW[:2] + OLD[1:], [], NEW[2:] + OLD[:1]], [NEW, REST, OLD]])
def test_order_of_arrival_changes_nothing(spark, work_dir, arrivals):
    store, folder = Warehouse(spark), f"{work_dir}/exports"
    os.makedirs(folder)
    for names in arrivals:
        for name in names:
            with open(f"{work_dir}/{name}", "w") as out:
                out.write(FILES[name] + "\n")
            os.rename(f"{work_dir}/{name}", f"{folder}/{name}.csv")
        found = watch_export_folder(store, folder, f"{work_dir}/checkpoint", files_per_trigger=2)
        if names == OLD and arrivals[0] == OLD:
            assert rows(found) == {("O", "loaded", 1, "5.5000000000")}
    assert rows(found) == {("O", "superseded", 0, None), ("N", "loaded", 2, "2.5000000000"), ("M", "waiting", 0, None)}
    assert rows(store.read(CLUSTERS), "pid", "cluster_id") == {("N", 2)}


def test_exports_that_arrive_together_are_loaded_together(spark, work_dir):
    store, folder = Warehouse(spark), f"{work_dir}/exports"
    os.makedirs(folder)
    for name in OLD + NEW:
        with open(f"{folder}/{name}.csv", "w") as out:
            out.write(FILES[name] + "\n")
    for _ in range(2):
        found = watch_export_folder(store, folder, f"{work_dir}/checkpoint", files_per_trigger=1)
        assert rows(found) == {("O", "superseded", 0, None), ("N", "loaded", 2, "2.5000000000")}
        # The empty table, and one load.
        assert len(os.listdir(store.folder.removeprefix("file:") + f"/{ROWS}")) == 2
