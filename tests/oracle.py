"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import duckdb

from plancast.sources.tables import RAW_TABLE_NAMES

SQL_DIR = Path(__file__).resolve().parents[1] / "plancast" / "plans" / "sql"


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in (*RAW_TABLE_NAMES, "stores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if v is None:
        return ("n", "")
    return (type(v).__name__, str(v))


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out)


def assert_same_rows(spark_rows, oracle_rows, label: str = "") -> None:
    a, b = canonical(spark_rows), canonical(oracle_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_oracle = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} oracle rows\n"
            f"only in spark: {only_spark}\nonly in oracle: {only_oracle}"
        )
