"""Keyed tables: a row key plus cells that later writes replace one by one.

A keyed table behaves like a wide-column store: each put writes some cells of
a row; a later put of the same key replaces only the cells it writes, and a
read returns, per key and column, the newest non-null value.  Here it is a
Parquet table of *stamped cells*: each cell is stored as
``struct(<order fields>..., v)`` and is null when the put did not write it.

Merging stamped cells is ``max`` per key and column.  ``max`` is associative,
commutative and idempotent, so the current row does not depend on how puts are
cut into batches, on the order batches arrive in, or on a batch being applied
twice.  Because it is an ordinary aggregate it also pre-merges on each task
before the shuffle: a key written by every writer costs one partial row per
task, not a hot reducer.

A catalog (JSON text, as wide-column connectors use) declares the row key and
the typed ``family:qualifier`` of each column.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_FIELD = "v"

_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "short": T.ShortType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class CatalogColumn:
    name: str
    family: str
    qualifier: str
    type_name: str

    @property
    def data_type(self) -> T.DataType:
        try:
            return _TYPES[self.type_name.lower()]
        except KeyError as e:
            raise ValueError(f"unsupported catalog type {self.type_name!r} for column {self.name!r}") from e


@dataclass(frozen=True)
class Catalog:
    """A keyed-table catalog: table name, row key and declared columns."""

    namespace: str
    table: str
    rowkey: str
    columns: tuple[CatalogColumn, ...]

    @classmethod
    def from_json(cls, text: str) -> Catalog:
        doc = json.loads(text)
        cols = tuple(
            CatalogColumn(name, spec["cf"], spec.get("col", name), spec["type"])
            for name, spec in doc["columns"].items()
        )
        rowkey = doc["rowkey"]
        if rowkey not in {c.name for c in cols}:
            raise ValueError(f"row key {rowkey!r} is not a declared column")
        return cls(doc["table"].get("namespace", "default"), doc["table"]["name"], rowkey, cols)

    @property
    def key_column(self) -> CatalogColumn:
        return next(c for c in self.columns if c.name == self.rowkey)

    @property
    def value_columns(self) -> tuple[CatalogColumn, ...]:
        return tuple(c for c in self.columns if c.name != self.rowkey)

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])


# The site-count table's catalog: row key ``key``, carrier and region in family
# ``primary``, the three counts as ints in family ``cf1``.
SITECOUNT_CATALOG_JSON = json.dumps(
    {
        "table": {"namespace": "operator", "name": "sitecount"},
        "rowkey": "key",
        "columns": {
            "key": {"cf": "rowkey", "col": "key", "type": "string"},
            "operateur": {"cf": "primary", "col": "operateur", "type": "string"},
            "region": {"cf": "primary", "col": "region", "type": "string"},
            "nb_sites_2g": {"cf": "cf1", "col": "nb_sites_2g", "type": "int"},
            "nb_sites_3g": {"cf": "cf1", "col": "nb_sites_3g", "type": "int"},
            "nb_sites_4g": {"cf": "cf1", "col": "nb_sites_4g", "type": "int"},
        },
    }
)

# The carrier-info table's catalog: row key ``code_op`` as text, the other
# fields in family ``info``.  ``nom_reg`` is a region name, so it is a string.
CARRIER_INFO_CATALOG_JSON = json.dumps(
    {
        "table": {"namespace": "operator", "name": "carrier_info"},
        "rowkey": "code_op",
        "columns": {
            "code_op": {"cf": "rowkey", "col": "code_op", "type": "string"},
            "nom_op": {"cf": "info", "col": "nom_op", "type": "string"},
            "nom_dep": {"cf": "info", "col": "nom_dep", "type": "string"},
            "nom_reg": {"cf": "info", "col": "nom_reg", "type": "string"},
            "insee_dep": {"cf": "info", "col": "insee_dep", "type": "int"},
        },
    }
)

# The site registry's catalog: row key ``site_id`` as text, the site's last known
# values as they were listed, and the date of the last extract that has it.
SITE_REGISTRY_CATALOG_JSON = json.dumps(
    {
        "table": {"namespace": "operator", "name": "site_registry"},
        "rowkey": "site_id",
        "columns": {
            "site_id": {"cf": "rowkey", "col": "site_id", "type": "string"},
            "last_listed": {"cf": "listing", "col": "last_listed", "type": "date"},
        }
        | {
            name: {"cf": "site", "col": name, "type": "string"}
            for name in ("nom_op", "nom_reg", "x_lambert_93", "y_lambert_93", "latitude", "longitude", "site_2g", "site_3g", "site_4g")
        },
    }
)


def project_by_catalog(df: DataFrame, catalog: Catalog, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the catalog's columns, cast to their declared types, each with
    its family and qualifier in the column metadata.

    An int key cast to string is plain decimal text (``-5``, ``7``).  ``keep``
    carries extra columns (for example record order) after the declared ones.
    """
    missing = [c.name for c in catalog.columns if c.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks catalog columns {missing}")
    cols = [
        F.col(c.name).cast(c.data_type).alias(c.name, metadata={"cf": c.family, "col": c.qualifier})
        for c in catalog.columns
    ]
    return df.select(*cols, *[F.col(k) for k in keep])


def stamped(column: str, order: Sequence[str]) -> Column:
    """A value column as a stamped cell ``struct(order..., v)``, null when the
    value is null (the put did not write that cell)."""
    return F.when(F.col(column).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(column).alias(VALUE_FIELD)))


def merge_cells(df: DataFrame, key: str, columns: Sequence[str], group_extra: Sequence[str] = ()) -> DataFrame:
    """Newest stamped cell per key (and ``group_extra``) and column."""
    return df.groupBy(*group_extra, key).agg(*[F.max(c).alias(c) for c in columns])


def merge_puts(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    group_extra: Sequence[str] = (),
    number: str | None = None,
) -> DataFrame:
    """The newest cell that plain puts wrote per key (and ``group_extra``) and
    column, stamped.

    Each task sorts its puts by key before it merges them.  Cells are stamped
    inside the merge, so the sorted rows hold the order fields once, not once
    for each cell.  ``number`` names a whole-number column that differs exactly
    where the key does: sorting by it takes less than by text.
    """
    cells = [F.max(stamped(c, order)).alias(c) for c in columns]
    if number is None:
        return df.groupBy(*group_extra, key).agg(*cells)
    return df.groupBy(*group_extra, number).agg(F.first(key).alias(key), *cells).drop(number)


def cell_values(df: DataFrame, key: str, columns: Sequence[str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Unwrap stamped cells to plain values (optionally cast)."""

    def value(c: str) -> Column:
        v = F.col(c)[VALUE_FIELD]
        if types and c in types:
            v = v.cast(types[c])
        return v.alias(c)

    return df.select(F.col(key), *[value(c) for c in columns])


def latest_value_per_key(df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per non-null key, each column's value from the newest row where it is
    non-null; null if none.  Rows with a null key are dropped."""
    return cell_values(merge_puts(df.where(F.col(key).isNotNull()), key, columns, order), key, columns)


def latest_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per non-null key, the newest whole row by ``order``, nulls included."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order])).alias("_row")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best).select("_row.*")
