"""The warehouse: a database of Parquet tables in Spark's catalog.

Tables are external: the catalog says which folders make up a table, and a write becomes
visible only when the catalog names its finished folder.  A job that stops half-way leaves
every table as it was, replaced files stay where they are, and with a metastore all later
applications find the tables under their names.

Large tables are partitioned (``schemas.PARTITIONS``), so that a filter on an export or a
date opens only its folders.  Facts that grow by appends have a second partition column,
``load``: the number of the append that brought the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.config import fresh_work_dir

LOAD = "load"

#: Tasks put their files in place themselves.  By default Spark's driver moves them all after
#: the last task, one by one, which takes long with a folder for each export.  A write that
#: stops half-way leaves files in its new folder, but no table ever names that folder.
IN_PLACE = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _text(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """The tables of ``database``, which is created under ``folder`` if it doesn't exist.

    Without a name, the database is a new one of this run.  Without a folder, it lies in the
    session's shared folder.
    """

    def __init__(self, spark: SparkSession, database: str | None = None, folder: str | None = None):
        self.spark = spark
        self.database = database or f"run_{uuid.uuid4().hex}"
        if not spark.catalog.databaseExists(self.database):
            folder = folder or fresh_work_dir(spark, self.database)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_text(folder)}")
        self.folder = spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def name(self, table: str) -> str:
        """The table's full name for SQL."""
        return f"`{self.database}`.`{table}`"

    def new_folder(self, table: str) -> str:
        """A folder for one write of a table."""
        return f"{self.folder}/{table}/{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def properties(self, table: str) -> dict[str, str]:
        """What the last write told about the table; nothing for an absent one."""
        if not self.exists(table):
            return {}
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]

    def publish(
        self, table: str, folder: str, schema: T.StructType, partition_by: Sequence[str] = (), properties: dict | None = None,
        source: str = "parquet", options: dict | None = None,
    ) -> None:
        """Make the finished files of ``folder`` the content of ``table``.

        A folder that no row went to gives an empty table.  The table is prepared under
        another name, so that it never shows half of its partitions.
        """
        self._files(folder)[0].mkdirs(self._files(folder)[1])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        told, read_by = (", ".join(f"{_text(k)} = {_text(v)}" for k, v in (x or {}).items()) for x in (properties, options))
        fresh = self.name(f"{table}_{uuid.uuid4().hex}")
        self.spark.sql(
            f"CREATE TABLE {fresh} ({columns}) USING {source} "
            + (f"OPTIONS ({read_by}) " if options else "")
            + f"{parts} LOCATION {_text(folder)} "
            + (f"TBLPROPERTIES ({told})" if told else "")
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {fresh} RECOVER PARTITIONS")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"ALTER TABLE {fresh} RENAME TO {self.name(table)}")

    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def write(self, folder: str, rows: DataFrame, partition_by: Sequence[str], *counts, gather: bool = True) -> dict[str, int]:
        """Write ``rows`` once to a new folder, and count on the way: all ``rows``, and what
        the aggregates ``counts`` ask for.

        Rows of a partition are gathered first, so that it gets few files.  With only a handful
        of partitions there are few files anyway, and ``gather=False`` saves that shuffle.
        """
        seen = Observation()
        if partition_by and gather:
            rows = rows.hint("rebalance", *partition_by)
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.options(**IN_PLACE).partitionBy(*partition_by).parquet(folder)
        return seen.get

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = (), properties: dict | None = None
    ) -> int:
        """Make ``rows`` the whole content of ``table``; returns their number."""
        folder = self.new_folder(table)
        counts = self.write(folder, rows, partition_by)
        self.publish(table, folder, rows.schema, partition_by, properties)
        return counts["rows"]

    def written_partitions(self, folder: str, column: str) -> dict[str, str]:
        """The folders that a write partitioned by ``column`` left, by the column's value."""
        files, path = self._files(folder)
        plain = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        found = [s.getPath() for s in files.listStatus(path) if s.isDirectory()]
        return {plain(p.getName().split("=", 1)[1]): p.toString() for p in found if p.getName().startswith(f"{column}=")}

    def name_files(self, written: str, column: str, folder: str, ending: str) -> None:
        """Move the files of a write partitioned by ``column``, one for each value, to ``folder``
        and name them by the value."""
        files, target = self._files(folder)
        files.mkdirs(target)
        for value, path in self.written_partitions(written, column).items():
            (part,) = (s.getPath() for s in files.listStatus(self._files(path)[1]) if s.getPath().getName().startswith("part-"))
            if not files.rename(part, self._files(f"{folder}/{value}{ending}")[1]):
                raise OSError(f"cannot name a file {value}{ending} in {folder}")

    def append(self, table: str, rows: DataFrame) -> None:
        """Add ``rows`` to ``table``, matching columns by name."""
        rows.write.mode("append").format("parquet").partitionBy(*self.partition_columns(table)).saveAsTable(self.name(table))

    def partitions(self, table: str) -> list[dict[str, str]]:
        """The values of each partition, as text."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [dict(map(unquote, part.split("=", 1)) for part in row.partition.split("/")) for row in found]

    def add_partitions(self, table: str, folders: Iterable[tuple[dict, str]]) -> None:
        """Add finished folders as partitions, all or none: if one exists already, this fails."""
        parts = " ".join(f"PARTITION ({_values(values)}) LOCATION {_text(folder)}" for values, folder in folders)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {parts}")

    def move_partition(self, table: str, values: dict, folder: str) -> None:
        """Make the finished files of ``folder`` the content of one partition."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({_values(values)}) SET LOCATION {_text(folder)}")

    def drop_partitions(self, table: str, values: Iterable[dict]) -> None:
        """Take partitions out of the table; their files stay."""
        parts = ", ".join(f"PARTITION ({_values(v)})" for v in values)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {parts}")


def _values(values: dict) -> str:
    return ", ".join(f"`{column}` = {_text(value)}" for column, value in values.items())
