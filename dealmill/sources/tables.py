"""Source tables for a run, loaded lazily and validated against their declared schemas."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from dealmill.operators.conform import conform, require_schema
from dealmill.schemas import SOURCE_TABLES
from dealmill.sources.jdbc import scan_jdbc_query
from dealmill.sources.parquet import scan_parquet
from dealmill.sources.run_scope import RunScope
from dealmill.sources.warehouse import scan_warehouse_query, substitute_table_names
from dealmill.sources.workspace import materialize

READERS = {
    "parquet": scan_parquet,
    "jdbc": scan_jdbc_query,
    "warehouse": scan_warehouse_query,
}
STRICT_JSON = {"mode": "FAILFAST"}

Settings = Mapping[str, Mapping[str, Any]]


class Sources:
    """Exposes each table in ``SOURCE_TABLES`` as an attribute, such as ``sources.offers``.

    ``load_table`` loads a table by name. Jobs take a ``Sources`` to stay independent of the storage backend.
    ``apply_scope`` returns the same sources filtered to one run, for backends that support predicate pushdown.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        apply_scope: Callable[[RunScope], "Sources"] | None = None,
    ):
        self._open_table = load_table
        self._narrow = apply_scope

    def within(self, scope: RunScope) -> "Sources":
        """Return sources covering at least ``scope``. Jobs still apply filters, which Spark pushes down to Parquet."""
        return self._narrow(scope) if self._narrow else self

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(f"{name} is not a source table")
        df = require_schema(self._open_table(name), SOURCE_TABLES[name], name)
        setattr(self, name, df)
        return df

    @property
    def catalog(self) -> tuple[DataFrame, DataFrame]:
        """The item-product links and products, in the argument order of the catalog operators."""
        return self.item_products, self.products

    @property
    def offer_children(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The grants, items and overrides, in the argument order of ``OfferChildren``."""
        return self.member_offers, self.offer_items, self.club_overrides

    @classmethod
    def of(cls, spark: SparkSession, data: "Tables") -> "Sources":
        """Return ``data`` if it is already a ``Sources``; otherwise treat it as a folder of tables."""
        return data if isinstance(data, Sources) else cls.in_folder(spark, data)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources from tables stored in ``folder`` as ``NAME.parquet``."""
        if not folder:
            raise ValueError("a folder of source tables is required")
        return cls(lambda name: scan_parquet(spark, get_table_path(folder, name)))

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: Settings, scope: RunScope | None = None
    ) -> "Sources":
        """Create sources from per-table reader settings.

        Each table's settings specify a ``reader`` from ``READERS`` and its arguments. With
        ``"cast": true``, mismatched columns are cast to their declared types instead of failing validation.
        String columns listed in ``json_columns`` are parsed as JSON, for databases without an array type.

        Database and warehouse queries should select the whole table, since each run applies its own ``scope``.
        Jobs scan a table several times, so JDBC results are materialized once in the work folder.
        """
        if not settings:
            raise ValueError("source settings are required")

        def load_table(name: str) -> DataFrame:
            if name not in settings:
                raise ValueError(f"the source settings do not say where to read {name}")
            reader_kwargs = dict(settings[name])
            reader = reader_kwargs.pop("reader", None)
            should_cast = reader_kwargs.pop("cast", False)
            if reader not in READERS:
                raise ValueError(
                    f"the reader of {name} must be one of {', '.join(READERS)}, not {reader!r}"
                )
            json_columns = reader_kwargs.pop("json_columns", ())
            if scope and reader != "parquet":
                reader_kwargs["query"] = scope.narrow(
                    name,
                    reader,
                    reader_kwargs["query"],
                    _get_offers_query(settings, name),
                )
            df = READERS[reader](spark, **reader_kwargs)
            if reader == "jdbc":
                df = materialize(df, name)
            for column in json_columns:
                df = df.withColumn(
                    column,
                    from_json(
                        column, SOURCE_TABLES[name][column].dataType, STRICT_JSON
                    ),
                )
            return conform(df, SOURCE_TABLES[name], name) if should_cast else df

        return cls(load_table, partial(cls.from_settings, spark, settings))


# Input to the built-in queries: a folder of Parquet tables or a Sources instance.
Tables = str | Sources


def _get_offers_query(settings: Settings, name: str) -> str | None:
    """Return the offers query if the named table uses the same source as offers, otherwise ``None``."""
    offers_settings = settings.get("offers", {})
    if any(
        offers_settings.get(key) != settings[name].get(key)
        for key in ("reader", "connection", "connector", "options")
    ):
        return None
    return substitute_table_names(
        offers_settings["query"], offers_settings.get("tables")
    )


def get_table_path(folder: Tables, name: str) -> str:
    """Return the Parquet path of the named table within a folder of source tables."""
    if isinstance(folder, Sources):
        raise ValueError(
            f"this job reads {name} from Parquet files, so it needs a folder of tables"
        )
    return f"{str(folder).rstrip('/')}/{name}.parquet"
