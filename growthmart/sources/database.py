"""Partitioned JDBC reads of the store's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthmart.schemas import PRIMARY_KEY, SCHEMAS
from growthmart.sources.zone import Zone


class Database:
    """A JDBC source for the store's tables.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``. ``connections`` is the
    number of primary key ranges read in parallel; set it according to the database's capacity.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        self.spark = spark
        self.url = url
        # Without a fetch size, some databases return a partition's entire result set at once.
        self.properties = {"fetchsize": "10000", **(properties or {})}
        self.connections = connections

    def read(self, table: str) -> DataFrame:
        """Read a full store table and cast it to its declared schema."""
        primary_key = PRIMARY_KEY[table]
        bounds_query = f"(SELECT MIN({primary_key}) AS lowest, MAX({primary_key}) AS highest FROM {table}) key_range"
        min_key, max_key = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            table,
            primary_key,
            min_key or 0,
            (max_key or 0) + 1,
            self.connections,
            properties=self.properties,
        )
        return df.select(
            [
                col(field.name).cast(field.dataType).alias(field.name)
                for field in SCHEMAS[table]
            ]
        )


def open_source(spark: SparkSession, source: str | Zone | Database) -> Zone | Database:
    """Open a folder of tables or a ``jdbc:`` URL. An existing `Zone` or `Database` is returned unchanged."""
    if isinstance(source, (Zone, Database)):
        return source
    return (
        Database(spark, source)
        if str(source).startswith("jdbc:")
        else Zone(spark, source).snapshot()
    )
