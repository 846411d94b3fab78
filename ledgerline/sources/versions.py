"""Versions of a warehouse: all its tables switch as one set, by one small file.

Every refresh writes into a layer of its own (a folder ``layer=<name>`` inside each
table) and never touches another. A version is a file that lists, for each table,
the layers that readers see, and the months of an older layer that a newer one
replaces. The version with the highest number is current. A refresh that fails has
published none, so readers keep the set before it; going back to an earlier version
publishes its list again and computes nothing.

Layers that no version lists any more can be deleted when no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import BANKS, CATEGORIES, FACT, GOLD_COLUMNS, LOCATIONS, PRODUCTS, SILVER_COLUMNS
from .warehouse import GOLD, QUARANTINE, Warehouse

SILVER_FACT = f"silver/{FACT}"
VERSIONED_TABLES = (SILVER_FACT, *(f"silver/{t}" for t in (PRODUCTS, LOCATIONS, BANKS, CATEGORIES)), QUARANTINE, GOLD)

# Tables of contract rows, stored by month and read with these columns.
_MONTHLY = {SILVER_FACT: SILVER_COLUMNS, GOLD: GOLD_COLUMNS}


class VersionConflictError(RuntimeError):
    """Another refresh published a version in the meantime."""


@dataclass(frozen=True)
class Part:
    """A layer of a table, without the months that later layers hold instead."""

    layer: str
    replaced_months: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    """What readers see: the parts of each table, and the deliveries they hold."""

    number: int
    tables: dict[str, tuple[Part, ...]] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()


@dataclass(frozen=True)
class VersionedWarehouse:
    """A warehouse at ``root`` (any Hadoop-compatible URI) that keeps versions."""

    root: str

    def new_layer(self, run_time: datetime) -> Warehouse:
        """An unused layer to write the tables of one refresh into."""
        return Warehouse(self.root, f"{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")

    # ---- versions ---------------------------------------------------------
    def numbers(self, spark: SparkSession) -> list[int]:
        """The numbers of all version files, in order."""
        folder, fs = _path(spark, f"{self.root}/versions")
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def version(self, spark: SparkSession, number: int) -> Version | None:
        """The version of that number; None if its file was left unfinished."""
        path, fs = _path(spark, self._file(number))
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            stored = json.loads(text)
        except json.JSONDecodeError:
            return None
        tables = {
            name: tuple(Part(p["layer"], tuple(p["replaced_months"])) for p in parts)
            for name, parts in stored["tables"].items()
        }
        return Version(stored["number"], tables, tuple(stored["deliveries"]))

    def current(self, spark: SparkSession) -> Version:
        """The latest complete version; an empty one, number 0, before the first refresh."""
        for number in reversed(self.numbers(spark)):
            version = self.version(spark, number)
            if version:
                return version
        return Version(0)

    def publish(self, spark: SparkSession, base: Version, tables: dict[str, tuple[Part, ...]], deliveries: tuple[str, ...]) -> Version:
        """Make ``tables`` current, all at once. ``base`` is the version they were made
        from: if another one was published since, nothing changes and
        :class:`VersionConflictError` is raised."""
        numbers = self.numbers(spark)
        if self.current(spark).number != base.number:
            raise VersionConflictError(f"version {base.number} of {self.root} is no longer current")
        version = Version(max(numbers, default=0) + 1, tables, deliveries)
        path, fs = _path(spark, self._file(version.number))
        try:
            stream = fs.create(path, False)
        except Exception as exc:
            if fs.exists(path):
                raise VersionConflictError(f"version {version.number} of {self.root} exists already") from exc
            raise
        stream.write(json.dumps(asdict(version)).encode())
        stream.close()
        return version

    def restore(self, spark: SparkSession, number: int) -> Version:
        """Make an earlier version current again, under a new number."""
        earlier = self.version(spark, number)
        if earlier is None:
            raise ValueError(f"version {number} of {self.root} is incomplete")
        return self.publish(spark, self.current(spark), earlier.tables, earlier.deliveries)

    def _file(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    # ---- tables -----------------------------------------------------------
    def read(self, spark: SparkSession, version: Version, table: str) -> DataFrame:
        """A table of a version: one scan over its layers, months pruned by folder."""
        base, parts = f"{self.root}/{table}", version.tables[table]
        reader = spark.read.option("basePath", base)
        columns = _MONTHLY.get(table)
        if columns:
            reader = reader.schema(", ".join(f"{c} {t}" for c, t in columns))
        rows = reader.parquet(*[f"{base}/layer={part.layer}" for part in parts])
        replaced = [
            (F.col("layer") == part.layer) & F.col("ano_mes").isin([date.fromisoformat(m) for m in part.replaced_months])
            for part in parts if part.replaced_months
        ]
        if replaced:
            rows = rows.where(~reduce(lambda a, b: a | b, replaced))
        return rows.select(*[c for c, _ in columns]) if columns else rows.drop("layer")

    def silver(self, spark: SparkSession, version: Version, table: str) -> DataFrame:
        return self.read(spark, version, f"silver/{table}")

    def gold(self, spark: SparkSession) -> DataFrame:
        """Gold as its readers see it now."""
        return self.read(spark, self.current(spark), GOLD)


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
