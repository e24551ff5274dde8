"""Versioned Parquet tables with atomic appends and replacements.

Layout under a table's root folder::

    root/v=000001-<id>/part=<value>/...   partitioned data of version 1
    root/v=000001-<id>/_COMMITTED         written last: the version is complete
    root/_staging/<id>/                   writes in progress

Readers use the highest committed version.  An append writes one partition to
the staging area and renames it into the current version, so a partition
appears whole or not at all and a retried append of an existing partition adds
nothing.  A replacement writes a complete new version and commits it with its
marker, so a stop half-way leaves the previous version in force.  Leftovers of
interrupted writes are never read.

Within a partition, rows can be filed by one more column (``filed_by``), so that
readers who filter on it open only the folders they need.

A table may sit on a read-only *base* (an existing table it starts from):
appended partitions are read together with the base, so starting a store
never copies the base; the first replacement writes a complete version and
the base is no longer read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fillwatch.sources import files

_VERSION = re.compile(r"^v=(\d{6})-[0-9a-f]{32}$")
_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.\-]+$")
COMMIT_MARKER = "_COMMITTED"
COMPLETE = "complete"
LAYERED = "layered"


def check_partition_value(value: str) -> str:
    """Partition values become folder names, so only plain characters are allowed."""
    if not isinstance(value, str) or not _SAFE_VALUE.match(value):
        raise ValueError(f"partition value must match [A-Za-z0-9_.-]+, got {value!r}")
    return value


class VersionedTable:
    """A Parquet table partitioned by one text column, versioned for atomic changes."""

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, partition_column: str, base: DataFrame | None = None,
        filed_by: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column
        self.folders = [partition_column] if filed_by is None else [partition_column, filed_by]
        self.base = None if base is None else base.select(*schema.fieldNames())
        if partition_column not in schema.fieldNames():
            raise ValueError(f"{partition_column} is not a column of the schema")

    # -- versions -----------------------------------------------------------
    def _versions(self) -> list[tuple[int, str]]:
        found = []
        for name in files.list_names(self.spark, self.root):
            match = _VERSION.match(name)
            if match and files.exists(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}"):
                found.append((int(match.group(1)), name))
        return sorted(found)

    def current_path(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/{versions[-1][1]}" if versions else None

    def _next_version_path(self) -> str:
        versions = self._versions()
        number = versions[-1][0] + 1 if versions else 1
        return f"{self.root}/v={number:06d}-{uuid.uuid4().hex}"

    def _uses_base(self, path: str | None) -> bool:
        if self.base is None:
            return False
        if path is None:
            return True
        return (files.read_text(self.spark, f"{path}/{COMMIT_MARKER}") or "").strip() != COMPLETE

    # -- reading ------------------------------------------------------------
    def _read_version(self, path: str | None) -> DataFrame:
        if path is None or not any(n.startswith(f"{self.partition_column}=") for n in files.list_names(self.spark, path)):
            return self.spark.createDataFrame([], self.schema)
        data_columns = [f for f in self.schema.fields if f.name not in self.folders]
        read_schema = T.StructType(data_columns + [self.schema[name] for name in self.folders])
        df = self.spark.read.schema(read_schema).option("basePath", path).parquet(path)
        return df.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The current version (over the base while no replacement was written)."""
        path = self.current_path()
        stored = self._read_version(path)
        return self.base.unionByName(stored) if self._uses_base(path) else stored

    def has_partition(self, value: str) -> bool:
        from pyspark.sql import functions as F

        path = self.current_path()
        check_partition_value(value)
        if path is not None and files.exists(self.spark, f"{path}/{self.partition_column}={value}"):
            return True
        if self._uses_base(path):
            return bool(self.base.where(F.col(self.partition_column) == value).limit(1).count())
        return False

    def existing_partitions(self, values) -> set[str]:
        """Which of ``values`` are present: one folder listing and at most one query of the base.

        The query returns at most one row per value asked about.
        """
        from pyspark.sql import functions as F

        wanted = [check_partition_value(v) for v in values]
        path = self.current_path()
        found = set()
        if path is not None:
            names = set(files.list_names(self.spark, path))
            found = {v for v in wanted if f"{self.partition_column}={v}" in names}
        rest = [v for v in wanted if v not in found]
        if rest and self._uses_base(path):
            column = F.col(self.partition_column)
            rows = self.base.where(column.isin(*rest)).select(column).distinct().collect()
            found |= {row[0] for row in rows}
        return found

    def read_partition(self, value: str) -> DataFrame:
        from pyspark.sql import functions as F

        return self.read().where(F.col(self.partition_column) == check_partition_value(value))

    # -- writing ------------------------------------------------------------
    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a complete new version and commit it."""
        target = self._next_version_path()
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").partitionBy(*self.folders).parquet(target)
        files.write_text(self.spark, f"{target}/{COMMIT_MARKER}", COMPLETE + "\n")
        return target

    def ensure_version(self) -> str:
        path = self.current_path()
        if path is None:
            path = self._next_version_path()
            files.make_dirs(self.spark, path)
            files.write_text(self.spark, f"{path}/{COMMIT_MARKER}", (LAYERED if self.base is not None else COMPLETE) + "\n")
        return path

    def stage(self, df: DataFrame) -> str:
        """Write the data columns of one partition to a fresh staging folder."""
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        rows = df.drop(self.partition_column)
        if self.folders[1:]:  # one folder's rows come together, in as many files as their size asks for
            rows = rows.hint("rebalance", *self.folders[1:])
        rows.write.mode("errorifexists").partitionBy(*self.folders[1:]).parquet(staging)
        return staging

    def publish(self, staging: str, value: str) -> bool:
        """Rename a staged partition into place; False if it already exists."""
        path = self.ensure_version()
        target = f"{path}/{self.partition_column}={check_partition_value(value)}"
        if files.rename(self.spark, staging, target):
            return True
        files.remove_own(self.spark, staging)
        return False

    def append_partition(self, df: DataFrame, value: str) -> bool:
        """Add one partition atomically; a partition that exists is left alone."""
        check_partition_value(value)
        if self.has_partition(value):
            return False
        return self.publish(self.stage(df.select(*self.schema.fieldNames())), value)
