"""Run templated SQL queries against warehouse tables."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from string import Template
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmill.operators.conform import require_schema

# Catalog query: join each item-product link to every active row of its product, without deduplicating.
ACTIVE_LINKS_QUERY = """
SELECT link.prod_id, link.item_nbr
FROM $item_products AS link
JOIN $products AS product ON product.prod_id = link.prod_id
WHERE product.prod_status_cd = 'ACTIVE'
"""


def _quote_table_name(table: str) -> str:
    if not re.fullmatch(r"[\w-]+(\.[\w-]+)*", table):
        raise ValueError(f"not a table name: {table!r}")
    return ".".join(f"`{part}`" for part in table.split("."))


def substitute_table_names(query: str, tables: Mapping[str, str] | None) -> str:
    """Replace each ``$name`` placeholder in ``query`` with the quoted table name from ``tables``."""
    return (
        Template(query).safe_substitute(
            {name: _quote_table_name(tables[name]) for name in tables}
        )
        if tables
        else query
    )


def scan_warehouse_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, str] | None = None,
    schema: StructType | None = None,
    connector: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the result of ``query``, resolving its ``$name`` placeholders from ``tables``.

    The query runs against the session catalog unless ``connector`` names a data source with a ``query``
    option, which also receives ``options``. The result is validated against ``schema`` if provided.
    """
    sql = substitute_table_names(query, tables)
    if connector:
        df = (
            spark.read.format(connector)
            .options(**(options or {}))
            .option("query", sql)
            .load()
        )
    else:
        df = spark.sql(sql)
    return require_schema(df, schema, "the warehouse query's result") if schema else df


@contextmanager
def named_tables(spark: SparkSession, **tables: DataFrame) -> Iterator[dict[str, str]]:
    """Register DataFrames as uniquely named temp views so that warehouse queries can run without a warehouse."""
    view_names = {placeholder: f"{placeholder}_{uuid4().hex}" for placeholder in tables}
    try:
        for placeholder, df in tables.items():
            df.createTempView(view_names[placeholder])
        yield view_names
    finally:
        for view_name in view_names.values():
            spark.catalog.dropTempView(view_name)
