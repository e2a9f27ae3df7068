"""Transform price pairs into clearance savings records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from dealmill.functions.savings import (
    clearance_items_array,
    clearance_savings_id,
    markdown_amount,
    placeholder_overrides_array,
    wrap_club_array,
)
from dealmill.operators.catalog import attach_products
from dealmill.operators.conform import convert_decimals
from dealmill.operators.prices import (
    PRICE_KEY,
    pair_with_base_prices,
    get_active_markdowns,
)
from dealmill.schemas import MONEY, SAVINGS, TEXT

# Header values shared by all clearance records.
CLEARANCE_HEADER = {
    "savingsType": "Clearance",
    "timeZone": "UTC",
    "discountType": "AMOUNT_OFF",
    "eventTag": 0,
}


def rename_clearance_columns(price_pairs: DataFrame) -> DataFrame:
    """Map price pair columns to the savings schema's names and types. Other columns pass through."""
    savings_columns = {
        "startDate": col("effectivedate").cast("string"),
        "endDate": col("expirationdate").cast("string"),
        "basePrice": col("base_price").cast(MONEY),
        "discountValue": markdown_amount(col("base_price"), col("markdown_price")),
        "itemId": col("itemnbr"),
        "clubNumber": col("clubnbr"),
    }
    source_columns = [
        *PRICE_KEY,
        "base_price",
        "markdown_price",
        "effectivedate",
        "expirationdate",
    ]
    return price_pairs.withColumns(savings_columns).drop(*source_columns)


def add_clearance_defaults(df: DataFrame) -> DataFrame:
    """Add defaults for fields that price actions lack. Clearance applies to all members and channels."""
    empty_array = array().cast("array<string>")
    defaults = {name: lit(value) for name, value in CLEARANCE_HEADER.items()}
    defaults |= {"applicableChannels": empty_array, "members": empty_array}
    if "productId" not in df.columns:
        defaults["productId"] = lit(None).cast(TEXT)
    return df.withColumns(defaults)


def with_catalog_product(prices: DataFrame, lookup: DataFrame) -> DataFrame:
    """Look up ``productId`` and the mapping status by ``itemnbr``, since price rows have no product id."""
    keyed_prices = prices.withColumns(
        {"itemId": col("itemnbr"), "productId": lit(None).cast(TEXT)}
    )
    return attach_products(keyed_prices, lookup).drop("itemId")


def clearance_rows(price_pairs: DataFrame, id_separator: str = "") -> DataFrame:
    """Build one flat row per price pair, with all savings header columns and ``itemId``."""
    club = col("clubNumber")
    id_columns = {
        "savingsId": clearance_savings_id(club, col("itemId"), id_separator),
        "clubs": wrap_club_array(club),
    }
    return (
        add_clearance_defaults(rename_clearance_columns(price_pairs))
        .withColumns(id_columns)
        .drop("clubNumber")
    )


def with_money_as_text(df: DataFrame) -> DataFrame:
    """Format ``basePrice`` and ``discountValue`` as strings with two decimal places, such as ``0.50``."""
    rounded_amounts = {
        name: col(name).cast("decimal(31,2)") for name in ("basePrice", "discountValue")
    }
    return convert_decimals(df.withColumns(rounded_amounts), to=TEXT)


def with_clearance_lists(df: DataFrame) -> DataFrame:
    """Add the ``items`` and ``clubOverrides`` arrays. Product id and mapping status must already be resolved."""
    items = clearance_items_array(
        col("itemId"), col("productId"), col("productItemMappingStatus")
    )
    return df.withColumns(
        {"items": items, "clubOverrides": placeholder_overrides_array()}
    )


def clearance_records(
    actions: DataFrame,
    lookup: DataFrame,
    run_date: date,
    stores: Sequence[int] | None = None,
    id_separator: str = "",
    end_date: date | None = None,
) -> DataFrame:
    """Build one savings record per price pair, using the item's product from ``lookup``.

    Products are joined to markdowns before pairing to avoid shuffling the price pairs.
    """
    markdowns = with_catalog_product(
        get_active_markdowns(actions, run_date, stores, end_date), lookup
    )
    clearance_df = clearance_rows(
        pair_with_base_prices(markdowns, actions, stores), id_separator
    )
    return with_clearance_lists(clearance_df).select(*SAVINGS.names)
