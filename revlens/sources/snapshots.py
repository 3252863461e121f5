"""Parquet tables below one folder that are replaced as a whole, and together.

Every change first writes new files beside the old ones and then adds one entry to
the ``versions`` folder, which names the folder of each table. The entry appears in
one step under the next free number, so readers see all tables of a change or none,
a failed write changes nothing, and results read from an older version stay readable.

Of two writers at once, the first to finish takes the number; the other one fails
with :class:`Conflict` and changes nothing. A writer that read the tables before
changing them also fails if someone else has changed them since.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSIONS_SCHEMA = "version bigint, tables map<string,string>"


class Conflict(RuntimeError):
    """Another writer changed the tables first."""


class Snapshots:
    """The tables below ``root``; all reads go to the newest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._based_on: int | None = None
        self._staged: dict[str, str] = {}
        self._made: set[str] = set()

    def _versions(self) -> list[tuple[int, dict[str, str]]]:
        """All versions, newest first."""
        reader = self.spark.read.schema(VERSIONS_SCHEMA).option("recursiveFileLookup", "true")
        try:
            rows = reader.parquet(f"{self.root}/versions").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(((row.version, dict(row.tables)) for row in rows), key=lambda entry: -entry[0])

    def current(self) -> tuple[int, dict[str, str]]:
        """Newest version and the folder of each of its tables; version 0 has none."""
        return next(iter(self._versions()), (0, {}))

    def _take(self, version: int, tables: dict[str, str]) -> None:
        """Add an entry for ``version``, or fail if there is one. Renaming a finished folder does both in one step."""
        draft = f"{self.root}/drafts/{uuid.uuid4().hex}"
        named = F.create_map(*(F.lit(part) for entry in tables.items() for part in entry))
        self.spark.range(0, 1, 1, 1).select(F.lit(version).cast("bigint").alias("version"), named.alias("tables")).write.parquet(draft)
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        settings = context._jsc.hadoopConfiguration()
        files = hadoop.Path(self.root).getFileSystem(settings)
        source, target = (files.makeQualified(hadoop.Path(path)) for path in (draft, f"{self.root}/versions/{version}"))
        files.mkdirs(target.getParent())
        replace_nothing = context._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            hadoop.FileContext.getFileContext(files.getUri(), settings).rename(source, target, replace_nothing)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            raise Conflict(f"version {version} below {self.root} was written by someone else") from error

    def point(self, **paths: str) -> None:
        """Make existing Parquet files the content of the named tables, in one step."""
        based_on, self._based_on = self._based_on, None
        version, tables = self.current()
        if based_on not in (None, version):
            raise Conflict(f"tables below {self.root} were read at version {based_on}, now they are at {version}")
        self._take(version + 1, {**tables, **paths})

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table that becomes current with the next change by this object, and read it back."""
        if self._based_on is None:
            self._based_on, _ = self.current()
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self._made.add(path)
        self._staged[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, **tables: DataFrame) -> None:
        """Write the given tables to new folders, then make them and all staged ones current in one step."""
        for name, df in tables.items():
            self.stage(name, df)
        staged, self._staged = self._staged, {}
        self.point(**staged)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """The current content of one table. The next change by this object counts as based on what it read first."""
        version, tables = self.current()
        if name not in tables:
            raise KeyError(f"no table {name!r} below {self.root}")
        if self._based_on is None:
            self._based_on = version
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(tables[name])

    def expired(self, keep: int = 2) -> list[str]:
        """Folders that only versions before the newest ``keep`` use, for an operator to remove.

        Only folders below ``root`` are named; tables that were taken over from elsewhere are not.
        """
        versions = self._versions()
        used = {path for _, tables in versions[:keep] for path in tables.values()}
        old = {path for _, tables in versions[keep:] for path in tables.values()}
        return sorted(path for path in old - used if path.startswith(f"{self.root}/"))

    def remove_expired(self, keep: int = 2) -> list[str]:
        """Remove expired folders that this object wrote itself, and name them. Others are left to an operator."""
        context = self.spark.sparkContext
        gone = self._made.intersection(self.expired(keep))
        for path in gone:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made -= gone
        return sorted(gone)
