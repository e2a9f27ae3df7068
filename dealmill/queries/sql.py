"""Shared DuckDB SQL fragments for the reference queries. Not executed by any job."""

from datetime import datetime

from dealmill.queries.defaults import RUN_TIME, STORE

BROADREACH = "offer_source = 'BROADREACH'"
PERSONALIZED = "offer_source IN ('Tetris', 'TIO')"
EITHER_FEED = "offer_source IN ('BROADREACH', 'Tetris', 'TIO')"
VALID_DISCOUNT = """discount_value > 0 AND NOT isnan(discount_value)
    AND discount_type IN ('DOLLAR_OFF_EACH', 'AMOUNT_OFF', 'PERCENT_OFF')"""
EVENT_TAG = "CASE WHEN list_contains(labels, 'event') THEN 2 WHEN list_contains(labels, 'ISB') THEN 1 ELSE 0 END"
# Cast via string to preserve the digits of the double's shortest decimal representation.
DISCOUNT_AS_MONEY = "TRY_CAST(discount_value::VARCHAR AS DECIMAL(38, 9))"
SECONDS_FORMAT = "'%Y-%m-%d %H:%M:%S'"
MINUTES_FORMAT = "'%Y-%m-%d %H:%M'"
MINUTES_12_HOUR_FORMAT = "'%Y-%m-%d %I:%M'"
PLACEHOLDER_OVERRIDES = "[{'clubNumber': 0, 'clubStartDate': '', 'clubEndDate': ''}]"

ACTIVE_LINKS = """(
    SELECT prod_id, item_nbr FROM item_products JOIN products USING (prod_id) WHERE prod_status_cd = 'ACTIVE')"""
ITEM_PRODUCTS = f"(SELECT DISTINCT item_nbr, prod_id FROM {ACTIVE_LINKS} WHERE item_nbr IS NOT NULL)"
LOOKUP = f"""(
    SELECT item_nbr, min(prod_id) AS catalog_product, count(DISTINCT prod_id) AS product_count,
           count(*) AS link_count
    FROM {ACTIVE_LINKS} WHERE item_nbr IS NOT NULL GROUP BY item_nbr)"""
RESOLVED_PRODUCT = "coalesce(nullif(product_id, ''), catalog_product)"

MEMBER_GRANTS = """(
    SELECT offer_id, trim(membership_id, ' ') AS membership_id FROM member_offers
    WHERE regexp_full_match(trim(membership_id, ' '), '[0-9]{11}'))"""
VALID_GRANT_CHANGES = """(
    SELECT offer_id, trim(membership_id, ' ') AS membership_id, change_type, changed_at FROM grant_log
    WHERE regexp_full_match(trim(membership_id, ' '), '[0-9]{11}')
      AND change_type IN ('GRANT', 'REVOKE') AND changed_at IS NOT NULL)"""
LIST_TOKENS = """(
    SELECT row_id, membership_nbr, unnest(pieces) AS piece, generate_subscripts(pieces, 1)::INT AS place
    FROM (SELECT row_number() OVER (ORDER BY membership_nbr, prod_id) AS row_id, membership_nbr,
                 string_split(prod_id, ',') AS pieces
          FROM recommendations))"""
LISTED_PRODUCTS = f"""(
    SELECT row_id, membership_nbr, trim(piece, ' ') AS product_id, place
    FROM {LIST_TOKENS} WHERE trim(piece, ' ') <> '')"""


def mapping_status_sql(product_expr: str, count_expr: str = "product_count") -> str:
    return f"CASE WHEN {count_expr} > 1 THEN '1-to-multiple' WHEN {product_expr} IS NULL THEN 'missing' ELSE 'normal' END"


def item_entry_sql(
    item_expr: str, product_expr: str, item_type_expr: str = "NULL"
) -> str:
    return f"""{{'itemId': {item_expr}, 'productId': coalesce({product_expr}, ''),
        'itemType': coalesce({item_type_expr}, 'DiscountedItem'),
        'productItemMappingStatus': {mapping_status_sql(product_expr)}}}"""


def price_pairs_sql(store: int | None = None, run_time: datetime = RUN_TIME) -> str:
    return f"""(
    SELECT itemnbr, clubnbr, base.retailamount AS base_price, markdown.retailamount AS markdown_price,
           markdown.effectivedate, markdown.expirationdate,
           (base.retailamount::DECIMAL(19, 2) - markdown.retailamount)::DECIMAL(19, 2) AS discount
    FROM retail_actions base JOIN retail_actions markdown USING (itemnbr, clubnbr)
    WHERE base.retailtype = 'BP' AND markdown.retailtype = 'MD' AND base.retailamount > markdown.retailamount
      AND DATE '{run_time.date()}' BETWEEN markdown.effectivedate AND markdown.expirationdate
      AND {"true" if store is None else f"clubnbr = {store}"})"""


def active_offers_sql(source_filter: str, run_time: datetime = RUN_TIME) -> str:
    return f"(SELECT * FROM offers WHERE {source_filter} AND TIMESTAMP '{run_time}' BETWEEN start_datetime AND end_datetime)"


def discount_offers_sql(source_filter: str, run_time: datetime = RUN_TIME) -> str:
    return f"(SELECT * FROM {active_offers_sql(source_filter, run_time)} WHERE {VALID_DISCOUNT})"


def published_offers_sql(
    source_filter: str = EITHER_FEED, run_time: datetime = RUN_TIME
) -> str:
    return f"""(
    SELECT * FROM {discount_offers_sql(source_filter, run_time)}
    WHERE offer_id IN (SELECT offer_id FROM offer_items WHERE item_number IS NOT NULL)
      AND ({BROADREACH} OR offer_id IN (SELECT offer_id FROM member_offers)))"""


def joined_rows_sql(offers_sql: str) -> str:
    return f"""(
    SELECT offer.*, item_number, product_id, item_type, membership_id, club_number AS exclusive_club_number,
           override.start_datetime AS exclusive_club_startdate, override.end_datetime AS exclusive_club_enddate
    FROM {offers_sql} offer
    JOIN offer_items USING (offer_id)
    LEFT JOIN member_offers USING (offer_id)
    LEFT JOIN club_overrides override USING (offer_id)
    WHERE item_number IS NOT NULL)"""


def clearance_header_sql(separator: str = "") -> str:
    return f"""clubnbr || '{separator}' || itemnbr AS savingsId, 'Clearance' AS savingsType,
        effectivedate::VARCHAR AS startDate, expirationdate::VARCHAR AS endDate, 'UTC' AS timeZone,
        'AMOUNT_OFF' AS discountType, base_price::DECIMAL(38, 9) AS basePrice,
        discount::DECIMAL(38, 9) AS discountValue, []::VARCHAR[] AS applicableChannels,
        [clubnbr::INT] AS clubs, 0 AS eventTag"""


def offer_header_sql(money: str = "DECIMAL(38, 9)", event_tag: str = EVENT_TAG) -> str:
    return f"""offer_id::VARCHAR AS savingsId, offer_source AS savingsType,
        strftime(start_datetime, {SECONDS_FORMAT}) AS startDate, strftime(end_datetime, {SECONDS_FORMAT}) AS endDate,
        time_zone AS timeZone, discount_type AS discountType, 0::{money} AS basePrice,
        {"discount_value" if money == "DOUBLE" else DISCOUNT_AS_MONEY} AS discountValue,
        applicable_channel AS applicableChannels, club_list AS clubs, {event_tag} AS eventTag"""


def clearance_records_sql(
    store: int | None = STORE, run_time: datetime = RUN_TIME
) -> str:
    return f"""(
    SELECT {clearance_header_sql("-" if store is None else "")}, []::VARCHAR[] AS members,
           [{item_entry_sql("itemnbr", "catalog_product")}] AS items, {PLACEHOLDER_OVERRIDES} AS clubOverrides
    FROM {price_pairs_sql(store, run_time)} LEFT JOIN {LOOKUP} ON item_nbr = itemnbr)"""


def offer_records_sql(offers_sql: str) -> str:
    return f"""(
    SELECT {offer_header_sql()}, members, items, clubOverrides
    FROM offers JOIN (
        SELECT offer_id,
               coalesce(list_sort(list(membership_id) FILTER (membership_id IS NOT NULL)), []) AS members,
               list_sort(list({item_entry_sql("item_number", RESOLVED_PRODUCT, "item_type")})) AS items,
               list_sort(list({{
                   'clubNumber': coalesce(exclusive_club_number, 0),
                   'clubStartDate': coalesce(strftime(exclusive_club_startdate, {MINUTES_12_HOUR_FORMAT}), ''),
                   'clubEndDate': coalesce(strftime(exclusive_club_enddate, {MINUTES_12_HOUR_FORMAT}), '')
               }})) AS clubOverrides
        FROM {joined_rows_sql(offers_sql)} LEFT JOIN {LOOKUP} ON item_nbr = item_number
        GROUP BY offer_id) USING (offer_id))"""


def daily_records_sql(run_time: datetime = RUN_TIME) -> str:
    return f"""(
    SELECT *, 'clearance' AS feed FROM {clearance_records_sql(STORE, run_time)}
    UNION ALL SELECT *, 'broadreach' FROM {offer_records_sql(published_offers_sql(BROADREACH, run_time))}
    UNION ALL SELECT *, 'personalized' FROM {offer_records_sql(published_offers_sql(PERSONALIZED, run_time))})"""
