"""Keyed-table source: the current row per key, with the columns a catalog
declares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators.keyed import Catalog
from sitelens.sinks.keyed import KeyedTable


def keyed_table_scan(spark: SparkSession, path: str, catalog_json: str, order: Sequence[str]) -> DataFrame:
    """Read the keyed table at ``path`` as the catalog text declares: its row
    key and declared columns, each the newest non-null value by ``order``."""
    catalog = Catalog.from_json(catalog_json)
    return KeyedTable(spark, path, catalog, order).current()
