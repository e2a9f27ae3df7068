"""Column expressions for parsing recommendation lists and building the storefront's JSON payloads."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    pmod,
    split,
    struct,
    to_json,
    transform,
    trim,
    xxhash64,
)

from dealmill.schemas import PAYLOAD_ITEM

# Constant feature values that the storefront expects on every item, alongside the product id "p".
ITEM_FEATURES = {
    "ipi": 24.0,
    "lpq": 1.0,
    "tot_ord": 7,
    "id": "155024682",
    "g1": 0.15842,
    "pb1": 0.15842,
    "qP": 1,
    "src": 1,
    "bvId": "155024682",
    "ptc": "PT1323014",
    "lpd": "20240707",
    "b1": 0.15842,
    "g2": 0.15839,
    "ipi1": 16.75,
    "g3": 0.070629999,
}
# Constant envelope fields shared by all payloads.
ENVELOPE = {"pbs": 1, "ts": 1720602704, "ct": 3}

# Inclusive cid bounds for the member table and for payloads.
TABLE_CIDS = (1000, 9999)
PAYLOAD_CIDS = (1, 1_000_000)


def split_product_list(text: Column) -> Column:
    """Split a comma-separated list without trimming. ``''`` yields one element and null yields an empty array."""
    return coalesce(split(text, ","), array().cast("array<string>"))


def listed_products(text: Column) -> Column:
    """Parse a product list in order, trimming spaces and dropping empty elements."""
    return array_remove(
        transform(split_product_list(text), lambda product: trim(product)), ""
    )


def seeded_cid(key_cols: list[Column], bounds: tuple[int, int], seed: int) -> Column:
    """Hash the seed and key columns to a uniformly distributed integer within the inclusive bounds.

    Unlike ``rand``, the result does not depend on partitioning, so it is deterministic across task retries.
    """
    low, high = bounds
    if low > high:
        raise ValueError(f"the lowest cid, {low}, is above the highest, {high}")
    return (
        pmod(xxhash64(lit(seed).cast("bigint"), *key_cols), lit(high - low + 1)) + low
    )


def expand_reco_items(
    products: Column, features: Mapping[str, object] | None = None
) -> Column:
    """Build one payload item per product, preserving order. ``features`` overrides values in ``ITEM_FEATURES``."""
    if unknown := sorted(set(features or ()) - set(ITEM_FEATURES)):
        raise ValueError(f"unknown item features: {', '.join(unknown)}")
    literals = {
        name: lit(value).cast(PAYLOAD_ITEM[name].dataType)
        for name, value in {**ITEM_FEATURES, **(features or {})}.items()
    }
    return transform(
        products,
        lambda product: struct(
            *(literals.get(name, product).alias(name) for name in PAYLOAD_ITEM.names)
        ),
    )


def build_reco_envelope(cid: Column, items: Column, inner_cid: bool = True) -> Column:
    """Build the full payload struct. If ``inner_cid`` is set, ``data`` also includes the cid as a string."""
    data = struct(
        lit(ENVELOPE["pbs"]).alias("pbs"),
        lit(ENVELOPE["ts"]).cast("bigint").alias("ts"),
        *([cid.cast("string").alias("cid")] if inner_cid else []),
        lit(ENVELOPE["ct"]).alias("ct"),
        items.alias("items"),
    )
    return struct(cid.alias("CID"), data.alias("data"))


def serialize_json(document: Column, pretty: bool = False) -> Column:
    """Serialize a struct to single-line or pretty-printed JSON, keeping null fields."""
    return to_json(
        document, {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    )
