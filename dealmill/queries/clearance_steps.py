"""Step-by-step queries for the clearance job, across all stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions import savings
from dealmill.operators import clearance, conform, prices
from dealmill.operators.catalog import attach_products, item_product_lookup
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_DATE
from dealmill.sources.tables import Sources

PAIRS = sql.price_pairs_sql()


def _load_price_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir).retail_actions


def filter_retail_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter price actions to base prices."""
    return prices.filter_retail_scope(
        _load_price_actions(spark, data_dir), prices.BASE_PRICE
    )


FILTER_RETAIL_SCOPE_SQL = "SELECT * FROM retail_actions WHERE retailtype = 'BP'"


def filter_active_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markdowns that are active on the run date."""
    return prices.filter_active_markdowns(
        _load_price_actions(spark, data_dir), RUN_DATE
    )


FILTER_ACTIVE_MARKDOWNS_SQL = f"""
SELECT * FROM retail_actions WHERE retailtype = 'MD' AND DATE '{RUN_DATE}' BETWEEN effectivedate AND expirationdate"""


def join_price_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join base prices to active markdowns on item and store, without comparing amounts."""
    price_actions = _load_price_actions(spark, data_dir)
    base_prices = prices.filter_retail_scope(price_actions, prices.BASE_PRICE)
    return prices.join_price_markdown(
        base_prices, prices.filter_active_markdowns(price_actions, RUN_DATE)
    )


JOIN_PRICE_MARKDOWN_SQL = f"""
SELECT itemnbr, clubnbr, b.retailamount AS base_price, m.retailamount AS markdown_price,
       m.effectivedate, m.expirationdate
FROM ({FILTER_RETAIL_SCOPE_SQL}) b JOIN ({FILTER_ACTIVE_MARKDOWNS_SQL}) m USING (itemnbr, clubnbr)"""


def filter_positive_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price pairs where the markdown price is below the base price."""
    return prices.filter_positive_markdown(join_price_markdown(spark, data_dir))


FILTER_POSITIVE_MARKDOWN_SQL = f"SELECT * EXCLUDE (discount) FROM {PAIRS}"


def markdown_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact discount amount for each price pair."""
    amount = savings.markdown_amount(col("base_price"), col("markdown_price"))
    return filter_positive_markdown(spark, data_dir).select(
        "itemnbr", "clubnbr", amount.alias("discountValue")
    )


MARKDOWN_AMOUNT_SQL = (
    f"SELECT itemnbr, clubnbr, discount::DECIMAL(38, 9) AS discountValue FROM {PAIRS}"
)


def convert_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the decimal amounts in each price pair to doubles."""
    return conform.convert_decimals(filter_positive_markdown(spark, data_dir))


CONVERT_DECIMALS_SQL = f"""
SELECT * REPLACE (base_price::VARCHAR::DOUBLE AS base_price, markdown_price::VARCHAR::DOUBLE AS markdown_price)
FROM ({FILTER_POSITIVE_MARKDOWN_SQL})"""


def clearance_savings_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each price pair's savings ID as used in a single-store feed."""
    savings_id = savings.clearance_savings_id(col("clubnbr"), col("itemnbr"))
    return filter_positive_markdown(spark, data_dir).select(
        "clubnbr", "itemnbr", savings_id.alias("savingsId")
    )


CLEARANCE_SAVINGS_ID_SQL = (
    f"SELECT clubnbr, itemnbr, clubnbr::VARCHAR || itemnbr AS savingsId FROM {PAIRS}"
)


def wrap_club_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each price pair's store number in an array."""
    clubs = savings.wrap_club_array(col("clubnbr"))
    return filter_positive_markdown(spark, data_dir).select(
        "itemnbr", clubs.alias("clubs")
    )


WRAP_CLUB_ARRAY_SQL = f"SELECT itemnbr, [clubnbr::INT] AS clubs FROM {PAIRS}"


def rename_clearance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the price pair columns to match the savings schema."""
    return clearance.rename_clearance_columns(filter_positive_markdown(spark, data_dir))


RENAME_CLEARANCE_COLUMNS_SQL = f"""
SELECT effectivedate::VARCHAR AS startDate, expirationdate::VARCHAR AS endDate,
       base_price::DECIMAL(38, 9) AS basePrice, discount::DECIMAL(38, 9) AS discountValue,
       itemnbr AS itemId, clubnbr AS clubNumber
FROM {PAIRS}"""


def add_clearance_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the constant clearance columns to the renamed price pairs."""
    return clearance.add_clearance_defaults(rename_clearance_columns(spark, data_dir))


ADD_CLEARANCE_DEFAULTS_SQL = f"""
SELECT *, 'Clearance' AS savingsType, 'UTC' AS timeZone, 'AMOUNT_OFF' AS discountType, 0 AS eventTag,
       []::VARCHAR[] AS applicableChannels, []::VARCHAR[] AS members, NULL::VARCHAR AS productId
FROM ({RENAME_CLEARANCE_COLUMNS_SQL})"""


def clearance_items_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the single-element ``items`` array for each price pair."""
    sources = Sources.in_folder(spark, data_dir)
    clearance_df = clearance.clearance_rows(
        prices.build_price_pairs(sources.retail_actions, RUN_DATE), "-"
    )
    items = savings.clearance_items_array(
        col("itemId"), col("productId"), col("productItemMappingStatus")
    )
    return attach_products(clearance_df, item_product_lookup(*sources.catalog)).select(
        "savingsId", items.alias("items")
    )


CLEARANCE_ITEMS_ARRAY_SQL = (
    f"SELECT savingsId, items FROM {sql.clearance_records_sql(store=None)}"
)


def placeholder_overrides_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each price pair's ``clubOverrides`` array, which contains only the placeholder entry."""
    clearance_df = clearance.clearance_rows(
        filter_positive_markdown(spark, data_dir), "-"
    )
    return clearance_df.select(
        "savingsId", savings.placeholder_overrides_array().alias("clubOverrides")
    )


PLACEHOLDER_OVERRIDES_ARRAY_SQL = (
    f"SELECT savingsId, clubOverrides FROM {sql.clearance_records_sql(store=None)}"
)
