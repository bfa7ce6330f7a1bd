"""Spark catalog registration for stored tables, so that plain SQL reads them correctly.

Each entry is an external table whose partitions point to the current version folders. No data is copied, filters on
``day`` prune partitions in the catalog without listing other days, and dropping the table does not delete its files.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickloom.sources.files import map_io_concurrently

# Table properties: the table's data folder, and that folder's version stamp at the last partition sync.
_FOLDER = "tickloom.folder"
_STAMP = "tickloom.stamp"
_PARTITIONS_PER_STATEMENT = 1000


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist. The location is only used by tables that others create in it."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"A database name has only letters, digits and underscores, unlike {name!r}."
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(location)}"
    )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog entry, named ``database.table``, for the table stored at a fully qualified path."""

    spark: SparkSession
    name: str
    folder: str

    def exists(self) -> bool:
        """Return whether the table is registered in the session's catalog and points to this folder."""
        return self._properties().get(_FOLDER) == self.folder

    def create(self, schema: str, partition_types: Mapping[str, str]) -> None:
        """Register the table without adding partitions. Raise ``ValueError`` if another table already has the name."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._quoted} ({schema}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(' '.join, partition_types.items()))}) LOCATION {_quote_sql_string(self.folder)} "
            f"TBLPROPERTIES ('{_FOLDER}' = {_quote_sql_string(self.folder)})"
        )
        if not self.exists():
            raise ValueError(
                f"The name {self.name} is taken by another table than {self.folder}."
            )

    def stamp(self) -> str | None:
        """Return the version stamp of the last completed ``update``. The entry is stale if the folder's differs."""
        return self._properties().get(_STAMP)

    def partitions(self) -> dict[str, str | None]:
        """Map each registered partition to its version folder, or to ``None`` if it has no files."""
        self.spark.catalog.refreshTable(self._quoted)
        locations = dict.fromkeys(
            name
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self._quoted}").collect()
        )
        n_partition_cols = next(iter(locations), "").count("=")
        for file in self.spark.table(self._quoted).inputFiles():
            *partition, version = file.split("/")[-n_partition_cols - 2 : -1]
            locations["/".join(partition)] = "/".join([*partition, version])
        return locations

    def update(
        self, current: Mapping[str, str | None], target: Mapping[str, str], stamp: str
    ) -> None:
        """Add, relocate and drop partitions. Each switches atomically, so readers never see duplicate rows."""
        added = sorted(target.keys() - current.keys())
        removed = sorted(current.keys() - target.keys())
        for start in range(0, len(added), _PARTITIONS_PER_STATEMENT):
            batch = added[start : start + _PARTITIONS_PER_STATEMENT]
            self._alter(
                "ADD IF NOT EXISTS "
                + " ".join(
                    f"{_format_partition_spec(name)} {self._at(target[name])}"
                    for name in batch
                )
            )
        moved = (
            name
            for name in target.keys() & current.keys()
            if target[name] != current[name]
        )
        map_io_concurrently(
            self._alter,
            [
                f"{_format_partition_spec(name)} SET {self._at(target[name])}"
                for name in moved
            ],
        )
        map_io_concurrently(
            self._alter,
            [f"DROP IF EXISTS {_format_partition_spec(name)}" for name in removed],
        )
        self._alter(f"SET TBLPROPERTIES ('{_STAMP}' = {_quote_sql_string(stamp)})")
        self.spark.catalog.refreshTable(self._quoted)

    @property
    def _quoted(self) -> str:
        return ".".join(f"`{part}`" for part in self.name.split("."))

    def _properties(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self._quoted):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._quoted}").collect())

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._quoted} {clause}")

    def _at(self, version_folder: str) -> str:
        return f"LOCATION {_quote_sql_string(f'{self.folder}/{version_folder}')}"


def _format_partition_spec(partition: str) -> str:
    assignments = (
        segment.replace("=", " = '") + "'" for segment in partition.split("/")
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_sql_string(value: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", value) + "'"
