"""Named (catalog) tables: create, append, replace.

Tables are written through the session catalog in Spark's default format
(Parquet), so later scans get column pruning and pushed filters.  Identifiers
are quoted and the location is escaped, never pasted raw into SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str) -> str:
    """``a.b`` -> ```a`.`b```, doubling any backquote inside a part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` in the folder ``<location>/<database>.db`` when it
    does not exist yet (in the warehouse when ``location`` is None).

    An existing database keeps its first location.
    """
    stmt = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if location is not None:
        stmt += f" LOCATION {_sql_string(location.rstrip('/') + '/' + database + '.db')}"
    spark.sql(stmt)


def append_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append rows to ``db.table``, creating the database (at ``location``)
    and the table when absent.  Columns are matched by name; rows already
    there stay, and other tables are untouched."""
    if "." in table:
        ensure_database(df.sparkSession, table.split(".", 1)[0], location)
    df.write.mode("append").saveAsTable(table)


def replace_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Replace the contents of ``db.table`` with ``df``.

    Only that table is replaced; sibling tables in the database keep their
    rows.  The new rows are written beside the old ones first, so a write that
    fails leaves the table as it was.
    """
    if "." in table:
        ensure_database(df.sparkSession, table.split(".", 1)[0], location)
    spark = df.sparkSession
    staged = f"{table}_{uuid.uuid4().hex[:12]}"
    try:
        df.write.mode("errorifexists").saveAsTable(staged)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staged}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
