"""Reading the store's Parquet tables.

Every table lives at ``<root>/<name>.parquet``.  Reads are lazy, so Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = (
    "programs", "projects", "dictionary", "table_catalog", "table_links",
    "graph_nodes", "graph_edges", "submitted_docs", "batch_log", "file_index",
    "file_actions", "admin_requests", "subject_registry", "xml_mapping", "xml_docs",
)


class Store:
    """Lazy accessor for the tables under one folder, or under other paths where ``paths`` names them."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = paths or {}
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> Store:
        """The same store with other rows in some of its tables."""
        other = Store(self.spark, self.root, self.paths)
        other._cache = self._cache | tables
        return other

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(*self.paths.get(name, [self.path(name)]))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STORE_TABLES:
            raise AttributeError(name)
        return self.table(name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one named table of the store."""
    return Store(spark, root).table(name)
