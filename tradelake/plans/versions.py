"""Stored tables whose versions all stay readable.

A change writes only the rows that it adds to and removes from its tables, in a
folder of its own, and counts from the moment its version is listed. A change that
stops midway leaves nothing behind that a reader sees, and no file is ever
overwritten. Any session that knows the folder finds the newest version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SINCE, UNTIL = "_since", "_until"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def publish(spark: SparkSession, path: str, entry: Row) -> None:
    """Add ``entry`` to the list at ``path``; its file appears as a whole or not at all."""
    spark.createDataFrame([entry]).coalesce(1).write.mode("append").parquet(path)


def published(spark: SparkSession, path: str) -> list[Row]:
    """The entries of the list at ``path``, by their ``number``. There is one for each job that published."""
    entries = read_if_present(spark, path)
    return [] if entries is None else sorted(entries.collect(), key=lambda entry: entry["number"])


class VersionedTables:
    """Tables below ``path``; ``keys`` names the columns that tell the rows of each table apart.

    Rows with the same key are removed together. Versions are numbered from 0. A table
    of the first version may be ``adopted`` from where it is stored already; columns that
    only later rows have are null there. One writer at a time may change the tables.
    """

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, list[str]]) -> None:
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys

    def versions(self) -> list[Row]:
        return published(self.spark, f"{self.path}/versions")

    def begin(self) -> Change:
        """A change on top of the newest version."""
        versions = self.versions()
        number = versions[-1]["number"] + 1 if versions else 0
        parts = [(v["number"], *part) for v in versions for part in v["parts"]]
        return Change(self, number, f"{self.path}/changes/{uuid.uuid4().hex[:12]}", parts)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The rows of a table in ``version``, by default the newest one."""
        return self.at(version)(name)

    def at(self, version: int | None = None) -> Callable[[str], DataFrame]:
        """A reader of tables by name, all in ``version`` or the newest one. The versions are listed once."""
        parts = [(v["number"], *part) for v in self.versions() for part in v["parts"]]
        parts = [part for part in parts if version is None or part[0] <= version]
        return lambda name: self.rows(name, parts)

    def written(self, name: str, kind: str, version: int) -> DataFrame | None:
        """The rows that ``version`` itself ``added`` to or ``removed`` from a table; None if it wrote none."""
        paths = [path for v in self.versions() if v["number"] == version for table, how, path in v["parts"] if (table, how) == (name, kind)]
        return self.spark.read.parquet(*paths).drop(SINCE, UNTIL) if paths else None

    def history(self, name: str) -> DataFrame:
        """Every row that some version held, with its ``first_version`` and ``last_version``.

        ``last_version`` is null for rows of the newest version.
        """
        parts, key = [(v["number"], *part) for v in self.versions() for part in v["parts"]], self.keys[name]
        rows, gone = self._parts(name, "added", parts), self._parts(name, "removed", parts)
        if gone is None:
            return rows.withColumnRenamed(SINCE, "first_version").withColumn("last_version", F.lit(None).cast("int"))
        spans = rows.select(*key, SINCE).join(gone.select(*key, UNTIL), key).where(F.col(UNTIL) > F.col(SINCE))
        ends = spans.groupBy(*key, SINCE).agg((F.min(UNTIL) - 1).alias("last_version"))
        return rows.join(ends, [*key, SINCE], "left").withColumnRenamed(SINCE, "first_version")

    def _parts(self, name: str, kind: str, parts: list[tuple]) -> DataFrame | None:
        """All rows that the given parts added to or removed from a table, with the version."""
        found = [(number, path) for number, table, how, path in parts if table == name and how == kind]
        tables = [self.spark.read.parquet(path).withColumn(SINCE, F.lit(n)) for n, t, how, path in parts if t == name and how == "adopted"]
        if found:
            # One scan over all changes, whose files hold their version.
            changed = self.spark.read.parquet(*(path for _, path in found))
            tables = [*tables, changed] if kind == "added" else [changed]
        elif kind == "removed":
            return None
        rows = None
        for table in tables:
            rows = table if rows is None else rows.unionByName(table, allowMissingColumns=True)
        return rows

    def largest(self, name: str, column: str, parts: list[tuple]) -> int:
        """The largest number in ``column`` of any row that the given parts ever added; 0 if there is none."""
        return self._parts(name, "added", parts).agg(F.max(column)).first()[0] or 0

    def rows(self, name: str, parts: list[tuple]) -> DataFrame:
        """The rows that live after all the given parts.

        Removed rows that share their key are reduced to one, so the join is with keys and not with rows.
        """
        rows, gone = self._parts(name, "added", parts), self._parts(name, "removed", parts)
        if gone is not None:
            ended = gone.groupBy(*(F.col(k).alias(f"_gone_{k}") for k in self.keys[name])).agg(F.max(UNTIL).alias(UNTIL))
            same = F.col(UNTIL) > F.col(SINCE)
            for key in self.keys[name]:
                same = same & (F.col(key) == F.col(f"_gone_{key}"))
            rows = rows.join(ended, same, "left_anti")
        return rows.drop(SINCE)


@dataclass
class Change:
    """Rows added and removed on top of a version; nobody else sees them before :meth:`publish`."""

    tables: VersionedTables
    number: int
    folder: str
    parts: list[tuple]
    made: list[tuple[str, str, str]] = field(default_factory=list)

    def _write(self, name: str, kind: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}-{kind}-{uuid.uuid4().hex[:6]}"
        rows.withColumn(SINCE if kind == "added" else UNTIL, F.lit(self.number)).write.parquet(path)
        self._note(name, kind, path)
        return self.tables.spark.read.parquet(path).drop(SINCE, UNTIL)

    def _note(self, name: str, kind: str, path: str) -> None:
        self.made.append((name, kind, path))
        self.parts.append((self.number, name, kind, path))

    def adopt(self, name: str, path: str) -> None:
        """Take a stored table as it is; its files must never change."""
        self._note(name, "adopted", path)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table; returns them as written."""
        return self._write(name, "added", rows)

    def remove(self, name: str, rows: DataFrame) -> DataFrame:
        """Remove rows of earlier versions; returns them as they were. Rows this change adds stay."""
        return self._write(name, "removed", rows)

    def before(self, name: str) -> DataFrame | None:
        """The rows of a table in the version that this change starts from; None if it has no such table."""
        parts = [part for part in self.parts if part[0] < self.number]
        return self.tables.rows(name, parts) if any(part[1] == name for part in parts) else None

    def read(self, name: str) -> DataFrame:
        """The rows of a table as this change leaves them so far."""
        return self.tables.rows(name, self.parts)

    def largest(self, name: str, column: str) -> int:
        """The largest number in ``column`` of any row that a version or this change has added."""
        return self.tables.largest(name, column, self.parts)

    def publish(self, note: str) -> int:
        """Make this change the newest version."""
        parts = [list(part) for part in self.made]
        publish(self.tables.spark, f"{self.tables.path}/versions", Row(number=self.number, note=note, parts=parts))
        return self.number
