"""Layered table storage: bronze, silver and gold as catalog databases.

Each table is Parquet at an explicit path ``<root>/<layer>/<name>`` and is
registered in the session catalog as ``<layer>.<name>``. A save replaces the
whole table, so a rerun never accumulates rows, and the
registration is refreshed so readers see the new files. Reading back a saved
table cuts the lineage: downstream models start from stored files instead of
recomputing their inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.files import list_entries, replace_folder

LAYERS = ("bronze", "silver", "gold")
#: How tables are stored: IDs and times as differences, and tightly packed. Takes about
#: 40 % less space than Spark's default, at little more time.
STORAGE = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.writer.version": "PARQUET_2_0",
}


class Warehouse:
    """Tables of the three layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, catalog: bool = True) -> None:
        """``catalog`` registers saved tables as ``<layer>.<name>`` in the session catalog."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer database if it is missing."""
        location = f"{self.root}/{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")

    def _replaceable(self, layer: str, name: str) -> bool:
        """Whether ``<layer>.<name>`` is registered; raises if it is a managed table.

        Only external registrations are replaced, since dropping them removes
        no data; a managed table of the same name is left alone.
        """
        qualified = f"{layer}.{name}"
        if not (self.spark.catalog.databaseExists(layer) and self.spark.catalog.tableExists(qualified)):
            return False
        if self.spark.catalog.getTable(qualified).tableType == "MANAGED":
            raise RuntimeError(f"{qualified} is a managed table; not replacing it")
        return True

    def register(self, layer: str, name: str, schema=None) -> None:
        """Point ``<layer>.<name>`` at the table's folder (metadata only)."""
        self.ensure_layer(layer)
        if self._replaceable(layer, name):
            self.spark.sql(f"DROP TABLE {layer}.{name}")
        self.spark.catalog.createTable(
            f"{layer}.{name}", path=self.path(layer, name), source="parquet", schema=schema
        )

    def save(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace ``<layer>.<name>`` with ``df`` and return the stored table.

        The registration is checked before anything is written. The new files are
        written beside the old table and change places with it in the end, so a
        write that fails leaves the old table readable. Its files stay in a hidden
        folder for readers that still use them, until the storage's retention removes
        them. The schema is known from ``df``, so reading back needs no inference.
        """
        if self.catalog:
            self._replaceable(layer, name)
        path = self.path(layer, name)
        fresh = f"{self.root}/{layer}/.{name}-{uuid.uuid4().hex}"
        df.write.options(**STORAGE).parquet(fresh)
        replace_folder(self.spark, fresh, path)
        if self.catalog:
            self.register(layer, name, df.schema)
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def stored_tables(self, layer: str) -> list[str]:
        """Names of the tables stored in ``layer``'s folder, sorted."""
        return [name for name, _, is_dir in list_entries(self.spark, f"{self.root}/{layer}") if is_dir]


def layer_catalog(
    spark: SparkSession,
    layers: Sequence[str] = LAYERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stored tables of ``layers`` as (table_schema, table_name), in layer order, then by name.

    With a ``warehouse`` the tables are those stored in its folders, which
    holds across sessions; without one, those registered in the session
    catalog.
    """
    rows = [(layer, name) for _, layer, name in _stored(spark, layers, warehouse)]
    return spark.createDataFrame(rows, "table_schema string, table_name string")


def layer_row_counts(
    spark: SparkSession,
    layers: Sequence[str] = LAYERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Row count of every stored table of ``layers``, bronze first, then silver, then gold.

    The table list is metadata; each count is a distributed aggregate and all
    of them run as one union, so one action returns every count.
    """
    names = _stored(spark, layers, warehouse)
    if not names:
        return spark.createDataFrame([], "table_schema string, table_name string, n_rows long")
    read = warehouse.table if warehouse else (lambda layer, name: spark.table(f"{layer}.{name}"))
    parts = [
        read(layer, name).agg(
            F.lit(layer).alias("table_schema"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(rank).alias("_layer_rank"),
        )
        for rank, layer, name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_layer_rank", "table_name").drop("_layer_rank")


def _stored(
    spark: SparkSession, layers: Sequence[str], warehouse: Warehouse | None
) -> list[tuple[int, str, str]]:
    """(layer rank, layer, table) of the stored tables, in layer order, then by name."""
    found = []
    for rank, layer in enumerate(layers):
        if warehouse is not None:
            names = warehouse.stored_tables(layer)
        elif spark.catalog.databaseExists(layer):
            names = sorted(t.name for t in spark.catalog.listTables(layer) if not t.isTemporary)
        else:
            names = []
        found.extend((rank, layer, n) for n in names)
    return found
