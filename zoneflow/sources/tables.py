"""Reading and writing tables as Parquet folders.

Every read uses a declared schema.  Tables that are replaced, cleared or
created together are written as a new version folder and published by
appending one commit record once every table is written.  Readers take the
newest committed version, so a stopped run leaves the previous version visible
and a rerun simply writes a new one.  Nothing that an earlier run wrote is
overwritten or removed.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from zoneflow.schemas import ALL_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = schema or ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's columns in order and type; columns not supplied are NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill columns the input omits with defaults; an explicit NULL stays NULL."""
    missing = {k: (v if hasattr(v, "_jc") else F.lit(v)) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def append_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows, matched to the target's columns by name."""
    conform(df, schema).write.mode("append").parquet(path)


class VersionedTables:
    """Tables under ``root`` that are published together, one version at a time."""

    COMMITS = "_commits"
    COMMIT_SCHEMA = T.StructType(
        [
            T.StructField("version", T.StringType()),
            T.StructField("committed_at", T.TimestampType()),
            T.StructField("tables", T.ArrayType(T.StringType())),
        ]
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> str:
        """Name a new, empty version; its tables start with no rows."""
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}.parquet"

    def write(self, version: str, name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(version, name))

    def commit(self, version: str, names: Iterable[str]) -> None:
        record = self.spark.createDataFrame(
            [(version, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None), list(names))],
            self.COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/{self.COMMITS}")

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Put ``tables`` in place of those of the same names, all at once; a failure changes nothing."""
        version = self.begin()
        try:
            for name, df in tables.items():
                self.write(version, name, df)
        except Exception:
            self.discard(version)
            raise
        self.commit(version, list(tables))
        return version

    def clear(self, schemas: Mapping[str, T.StructType]) -> None:
        """Leave the named tables without rows."""
        self.publish({name: self.spark.createDataFrame([], schema) for name, schema in schemas.items()})

    def create(self, schemas: Mapping[str, T.StructType]) -> None:
        """Make those of the named tables that don't exist yet, without rows."""
        missing = {name: schema for name, schema in schemas.items() if self.current(name) is None}
        if missing:
            self.clear(missing)

    def discard(self, version: str) -> None:
        """Remove what this run wrote for a version that it doesn't commit."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={version}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _commits(self) -> DataFrame | None:
        """All commit records, or None before the first."""
        try:
            return self.spark.read.schema(self.COMMIT_SCHEMA).parquet(f"{self.root}/{self.COMMITS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, name: str | None = None) -> str | None:
        """The newest committed version, of one table if named, or None if there is none."""
        commits = self._commits()
        if commits is None:
            return None
        if name:
            commits = commits.where(F.array_contains("tables", name))
        latest = commits.agg(F.max_by("version", F.struct("committed_at", "version")).alias("v")).first()
        return latest["v"] if latest else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current(name)
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.schema(ALL_TABLES[name]).parquet(self.path(version, name))

    def snapshot(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """The named tables as one commit left them; a commit made meanwhile shows in all of them or in none.

        Tables that were never published are left out.
        """
        commits = self._commits()
        if commits is None:
            return {}
        named = commits.select("version", "committed_at", F.explode("tables").alias("name")).where(F.col("name").isin(*names))
        newest = named.groupBy("name").agg(F.max_by("version", F.struct("committed_at", "version")).alias("version"))
        return {r["name"]: self.read(r["name"], r["version"]) for r in newest.collect()}
