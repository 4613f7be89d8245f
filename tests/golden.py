"""A small hand-checked case: export B1 supersedes B0; store 1 changes
cluster between plans; C lacks store 2; A has a half cent; B1 has two rows in
one week; the last forecast row is outside every plan; sales hold a
negative value, an unplanned item and an unplanned week."""

from datetime import date
from decimal import Decimal

from plancast import schemas
from plancast.sources.tables import RawTables


def d(text: str) -> date:
    return date(int(text[:4]), int(text[4:6]), int(text[6:]))


DIGEST = [
    ("A", "20231201090000", "20240311", "20240324", "Spring"),
    ("B0", "20231201100000", "20240325", "20240331", "Easter"),
    ("B1", "20231215100000", "20240325", "20240331", "Easter"),
    ("C", "20231201110000", "20240401", "20240407", "April"),
]
CLUSTERS = [
    ("A", 1, 1, "Large"), ("A", 2, 2, "Small"),
    ("B0", 1, 1, "Large"), ("B0", 2, 1, "Large"),
    ("B1", 1, 2, "Small"), ("B1", 2, 1, "Large"),
    ("C", 1, 1, "Large"),
]
PLAN_SALES = [
    ("A", "20240317", 10, 1, "10.005"), ("A", "20240317", 20, 1, "8"), ("A", "20240317", 10, 2, "7"),
    ("A", "20240324", 20, 2, "4"), ("B0", "20240331", 30, 1, "999"), ("B1", "20240330", 30, 1, "2"),
    ("B1", "20240331", 30, 1, "3"), ("C", "20240407", 10, 1, "6"),
]
FORECAST = [
    ("20240317", 10, 1, 9), ("20240317", 20, 1, 8), ("20240317", 10, 2, 6),
    ("20240331", 30, 1, 4), ("20240414", 10, 1, 50),
]
SALES = [
    ("20230319", 10, 1, 2), ("20230319", 20, 1, 3), ("20230319", 10, 2, 2), ("20230326", 20, 2, -1),
    ("20230402", 30, 1, 4), ("20230319", 40, 1, 7), ("20230305", 10, 1, 1),
]


def golden_tables(spark, digest=DIGEST, clusters=CLUSTERS, plan_sales=PLAN_SALES, forecast=FORECAST, sales=SALES) -> RawTables:
    return RawTables(
        plan_digest=spark.createDataFrame(list(digest), schemas.PLAN_DIGEST),
        plan_clusters=spark.createDataFrame(list(clusters), schemas.PLAN_CLUSTERS),
        plan_sales=spark.createDataFrame(
            [(p, d(t), i, s, Decimal(v)) for p, t, i, s, v in plan_sales], schemas.PLAN_SALES
        ),
        forecast=spark.createDataFrame([(d(t), i, s, v) for t, i, s, v in forecast], schemas.FORECAST),
        store_sales=spark.createDataFrame([(d(t), i, s, v) for t, i, s, v in sales], schemas.STORE_SALES),
    )


def rows(df, *cols) -> set:
    """Result rows as a set of plain tuples (decimals as strings)."""
    out = set()
    for r in df.select(*cols).collect() if cols else df.collect():
        out.add(tuple(str(v) if isinstance(v, Decimal) else v for v in r))
    return out
