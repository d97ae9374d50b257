"""Publish stored tables and views under qualified names in Spark's catalog."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marketmill.sources.folders import Folder
from marketmill.sources.tables import StoredTable

DEFAULT_NAMESPACE = "public"


def resolve_namespace(configured: str | None, default: str = DEFAULT_NAMESPACE) -> str:
    """Return the configured name, trimmed and with no prefix added, or ``default`` if blank."""
    return (configured or "").strip() or default


class TableDescription(NamedTuple):
    """Catalog comments describing the grain and ``columns`` of a table or view."""

    text: str | None = None
    columns: Mapping[str, str] = {}


class Namespace:
    """A catalog namespace, created lazily on first publish.

    Its tables are stored under ``root`` in ``folder``, which defaults to the namespace name.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, folder: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.location = (Folder(spark, root) / (folder or name)).uri

    def qualified(self, name: str) -> str:
        """Return ``name`` qualified with this namespace and quoted for SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def table(self, name: str) -> StoredTable:
        """Return the stored table ``name`` in this namespace's folder."""
        return StoredTable(self.spark, f"{self.location}/{name}")

    def kind(self, name: str) -> str | None:
        """Return 'view' or 'table' for the catalog entry, or None if it does not exist."""
        entry_type = self._entry_type(name)
        return entry_type and ("view" if entry_type == "VIEW" else "table")

    def columns(self, name: str) -> list[tuple[str, str, str | None]]:
        """Return each column's name, type and comment from the catalog."""
        return list(
            map(tuple, self.spark.sql(f"DESCRIBE {self.qualified(name)}").collect())
        )

    def publish_table(
        self, name: str, description: TableDescription = TableDescription()
    ) -> None:
        """Register the current location of the stored table ``name`` in the catalog.

        The table stays readable during the update, unless it replaces a view or its schema changed.
        """
        table = self.table(name)
        qualified = self.qualified(name)
        schema = StructType()
        for field in table.schema():
            comment = description.columns.get(field.name)
            schema.add(
                field.name, field.dataType, metadata=comment and {"comment": comment}
            )
        columns = [
            (f.name, f.dataType.simpleString(), f.metadata.get("comment"))
            for f in schema
        ]
        if self._entry_type(name) == "EXTERNAL" and self.columns(name) == columns:
            self.spark.sql(
                f"ALTER TABLE {qualified} SET LOCATION {_quote_literal(table.location)}"
            )
            self.spark.catalog.refreshTable(qualified)
        else:
            self._free(name)
            options = {"description": description.text, "recursiveFileLookup": "true"}
            self.spark.catalog.createTable(
                qualified, table.location, "parquet", schema, **options
            )

    def publish_view(
        self, name: str, query: str, description: TableDescription = TableDescription()
    ) -> None:
        """Create the view ``name``, replacing any existing view or table.

        Column descriptions, if provided, must cover every column in order.
        """
        if self._entry_type(name) != "VIEW":
            self._free(name)
        column_comments = description.columns.items()
        columns = ", ".join(
            f"{_quote_identifier(c)} COMMENT {_quote_literal(text)}"
            for c, text in column_comments
        )
        comments = (
            f"({columns}) COMMENT {_quote_literal(description.text)}" if columns else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {comments} AS {query}"
        )

    def _entry_type(self, name: str) -> str | None:
        catalog = self.spark.catalog
        qualified = self.qualified(name)
        return (
            catalog.getTable(qualified).tableType
            if catalog.tableExists(qualified)
            else None
        )

    def _free(self, name: str) -> None:
        entry_type = self._entry_type(name)
        if entry_type is None:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.name)} "
                f"LOCATION {_quote_literal(self.location)}"
            )
        elif entry_type == "MANAGED":
            raise ValueError(
                f"replacing {self.qualified(name)} would delete the files it manages"
            )
        else:
            kind = "VIEW" if entry_type == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {self.qualified(name)}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
