"""Publish warehouse tables as SQL views and keep the views in sync as the tables change.

Tables are exposed to a session as temporary views `<layer>_<table>`, and to all sessions as catalog
views `<prefix><layer>.<table>`. The prefix and the list of case-insensitive layers are persisted
with the warehouse, so any job that commits or retires a table refreshes its views.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from answermill.functions.text import quote_identifier, string_literal_sql
from answermill.runtime import map_concurrently
from answermill.sources import filesystem
from answermill.sources.versions import TableVersion, VersionedTable

# Values are unchanged, but comparisons, joins and grouping ignore case and trailing spaces.
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE_RTRIM"

# A (layer, table folder name) pair.
TableKey = tuple[str, str]


@dataclass(frozen=True)
class PublicationSettings:
    """A warehouse's view settings. Catalog views are created only if `database_prefix` is set."""

    caseless_layers: list[str]
    database_prefix: str | None = None


@dataclass
class _SessionViewState:
    """A session's temporary views, the warehouse that owns them, and its change listeners."""

    root: str
    views: set[str] = field(default_factory=set)
    followers: dict[str, Callable[[TableKey], None]] = field(default_factory=dict)


_SESSION_VIEW_STATES: WeakKeyDictionary[SparkSession, _SessionViewState] = (
    WeakKeyDictionary()
)


class CatalogPublisher:
    """Manages the views of the warehouse at `root`, skipping any now owned by another warehouse."""

    def __init__(self, spark: SparkSession, root: str, usual: PublicationSettings):
        self._spark = spark
        self._root = filesystem.qualify_path(spark, root)
        self._usual = usual
        self._record = VersionedTable(spark, f"{self._root}/catalog/settings")

    def settings(self) -> PublicationSettings:
        """Return the persisted settings, or the defaults if they were never changed."""
        version = self._record.current()
        return PublicationSettings(**version.notes) if version else self._usual

    def change(self, **changes) -> None:
        """Persist updated settings. They apply to subsequent view refreshes."""
        settings = self.settings()
        if (new_settings := replace(settings, **changes)) != settings:
            self._record.next_version(StructType(), []).commit(**asdict(new_settings))

    def claim_session(self) -> None:
        """Bind the session's temporary views to this warehouse, dropping the previous owner's."""
        if not self._session_names():
            previous_state = _SESSION_VIEW_STATES.get(self._spark)
            for view in previous_state.views if previous_state else ():
                self._spark.catalog.dropTempView(view)
            _SESSION_VIEW_STATES[self._spark] = _SessionViewState(self._root)

    def claim_databases(
        self, layers: Iterable[str], *, only_absent: bool = False
    ) -> None:
        """Create each layer's database and mark this warehouse as its owner, if a prefix is set."""
        prefix = self.settings().database_prefix
        owner = string_literal_sql(self._root)
        for layer in layers if prefix is not None else ():
            database = quote_identifier(prefix + layer)
            location = f"{self._root}/catalog/{layer}"
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} "
                f"COMMENT {owner} LOCATION {string_literal_sql(location)}"
            )
            if not only_absent:
                self._spark.sql(f"COMMENT ON DATABASE {database} IS {owner}")

    def follow(self, listener_name: str, on_change: Callable[[TableKey], None]) -> None:
        """Register a table change listener, active while this warehouse owns the session views."""
        self.claim_session()
        _SESSION_VIEW_STATES[self._spark].followers[listener_name] = on_change

    def note_change(self, table_key: TableKey) -> None:
        """Refresh the views of a committed or retired table and notify the listeners."""
        self.renew([table_key])
        view_state = self._session_names()
        for on_change in list(view_state.followers.values()) if view_state else ():
            on_change(table_key)

    def renew(self, table_keys: list[TableKey]) -> None:
        """Point each table's views at its current version, or drop them if it has none."""
        settings = self.settings()
        view_state = self._session_names()
        databases = {
            layer: self._database(settings, layer) for layer in dict(table_keys)
        }

        def refresh_views(table_key: TableKey) -> None:
            layer, name = table_key
            version = VersionedTable(
                self._spark, f"{self._root}/{layer}/{name}"
            ).current()
            columns = version and _columns_sql(
                version, layer in settings.caseless_layers
            )
            if view_state and version:
                version.read().selectExpr(*columns).createOrReplaceTempView(
                    f"{layer}_{name}"
                )
                view_state.views.add(f"{layer}_{name}")
            elif view_state:
                self._spark.catalog.dropTempView(f"{layer}_{name}")
            view = f"{databases[layer]}.{quote_identifier(name)}"
            if databases[layer] and columns:
                query = f"SELECT {', '.join(columns)} FROM ({select_sql(version)})"
                self._spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
            elif databases[layer]:
                self._spark.sql(f"DROP VIEW IF EXISTS {view}")

        if view_state or any(databases.values()):
            map_concurrently(self._spark, refresh_views, table_keys)

    def _session_names(self) -> _SessionViewState | None:
        view_state = _SESSION_VIEW_STATES.get(self._spark)
        return view_state if view_state and view_state.root == self._root else None

    def _database(self, settings: PublicationSettings, layer: str) -> str | None:
        if settings.database_prefix is None:
            return None
        name = quote_identifier(settings.database_prefix + layer)
        catalog = self._spark.catalog
        owner = catalog.databaseExists(name) and catalog.getDatabase(name).description
        return name if owner == self._root else None


def select_sql(version: TableVersion) -> str:
    """Build a query for a version's rows. Columns missing from older paths are filled with null."""

    def select_path_sql(path: str) -> str:
        path_schema = (
            version.spark.read.parquet(path).schema
            if len(version.paths) > 1
            else version.schema
        )
        column_names = version.schema.names
        columns = (
            f"{quote_identifier(n) if n in path_schema.names else 'NULL'} AS {quote_identifier(n)}"
            for n in column_names
        )
        return f"SELECT {', '.join(columns)} FROM parquet.{quote_identifier(path)}{anti_join_sql}"

    anti_join_sql = ""
    if version.removed:
        join_keys = ", ".join(
            map(quote_identifier, version.spark.read.parquet(version.removed).columns)
        )
        anti_join_sql = f" ANTI JOIN parquet.{quote_identifier(version.removed)} USING ({join_keys})"
    empty_query = (
        f"SELECT inline(cast(array() AS array<{version.schema.simpleString()}>))"
    )
    return " UNION ALL ".join(map(select_path_sql, version.paths)) or empty_query


def _columns_sql(version: TableVersion, case_insensitive: bool) -> list[str]:
    is_string_by_column = {
        quote_identifier(field.name): field.dataType == StringType()
        for field in version.schema
    }
    return [
        (
            f"{name} COLLATE {CASE_INSENSITIVE_COLLATION} AS {name}"
            if is_string and case_insensitive
            else name
        )
        for name, is_string in is_string_by_column.items()
    ]
