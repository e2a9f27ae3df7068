"""Column expressions for savings record fields: ids, amounts, item entries and store overrides."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, concat, lit, size, struct, when
from pyspark.sql.types import DecimalType

from dealmill.schemas import ITEM_ENTRY, MONEY, OVERRIDE_ENTRY

# Downstream consumers of the savings feeds depend on these exact values.
DEFAULT_ITEM_TYPE = "DiscountedItem"
STATUS_MULTIPLE_PRODUCTS = "1-to-multiple"
STATUS_NO_PRODUCT = "missing"
STATUS_SINGLE_PRODUCT = "normal"


def clearance_savings_id(club: Column, item: Column, separator: str = "") -> Column:
    """Concatenate the store and item numbers. Without a separator, (12, 345) collides with (123, 45)."""
    return concat(club.cast("string"), lit(separator), item.cast("string"))


def markdown_amount(base: Column, markdown: Column) -> Column:
    """Base minus markdown price as decimal(38,9).

    Subtraction adds a digit, which Spark takes from the fraction when the operands already have 38.
    """
    operand_type = DecimalType(MONEY.precision - 1, MONEY.scale)
    return base.cast(operand_type) - markdown.cast(operand_type)


def wrap_club_array(club: Column) -> Column:
    """Wrap a store number in a single-element array for a savings record's store list."""
    return array(club.try_cast("int"))


def resolve_product_id(own: Column, mapped: Column) -> Column:
    """Return the row's product id, falling back to the catalog's if null or empty. Whitespace is not trimmed."""
    return when(own != "", own).otherwise(mapped)


def classify_mapping_status(product_count: Column, product_id: Column) -> Column:
    """Classify an item-to-product mapping. Ambiguous items are flagged even if the offer specifies a product."""
    return (
        when(product_count > 1, STATUS_MULTIPLE_PRODUCTS)
        .when(product_id.isNull(), STATUS_NO_PRODUCT)
        .otherwise(STATUS_SINGLE_PRODUCT)
    )


def item_entry(
    item: Column, product: Column, item_type: Column, status: Column
) -> Column:
    """Build a struct for a record's ``items`` array."""
    values = (item, product, item_type, status)
    return struct(
        *(
            value.alias(name)
            for name, value in zip(ITEM_ENTRY.names, values, strict=True)
        )
    )


def override_entry(club: Column, start: Column, end: Column) -> Column:
    """Build a struct for a record's ``clubOverrides`` array."""
    values = (club, start, end)
    return struct(
        *(
            value.alias(name)
            for name, value in zip(OVERRIDE_ENTRY.names, values, strict=True)
        )
    )


def clearance_items_array(item: Column, product: Column, status: Column) -> Column:
    """Build a clearance record's ``items`` array, which always contains exactly one item."""
    return array(item_entry(item, product, lit(DEFAULT_ITEM_TYPE), status))


def placeholder_overrides_array() -> Column:
    """Build ``clubOverrides`` for a record with no overrides: one placeholder for store 0 with empty timestamps."""
    return array(override_entry(lit(0), lit(""), lit("")))


def count_entries_with_status(items: Column, status: str) -> Column:
    """Count a record's item entries with the given mapping status."""
    statuses = items.getField("productItemMappingStatus")
    return size(statuses) - size(array_remove(statuses, status))
