"""Source and target databases over JDBC.

Reads are partitioned on a numeric key (``ogc_fid`` for legacy tables,
``t_id`` for the model) so every executor pulls one key range; a query may
replace the table name, in which case the database runs the filter.  Writes
either truncate and load (replace) or append, matching columns by name.
Geometry travels as well-known binary at this boundary: see ``wkb``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_source(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a table, or a ``(SELECT ...) AS q`` query, partitioned on a numeric key."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).options(**props)
    if partition_column is None:
        return reader.load()
    bounds = (
        reader.load()
        .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
        .first()
    )
    if bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"] + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def replace_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Empty the target table (keeping its definition), then load ``df``."""
    df.write.format("jdbc").mode("overwrite").option("truncate", "true").option("url", url).option(
        "dbtable", table
    ).options(**dict(properties or {})).save()


def append_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).options(
        **dict(properties or {})
    ).save()
