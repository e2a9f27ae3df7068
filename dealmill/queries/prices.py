"""Price and markdown report queries."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.functions.offers import BROADREACH_SOURCES
from dealmill.models.markdown_depth import (
    depth_errors,
    depth_examples,
    fit_depth_model,
    is_held_out,
)
from dealmill.operators import price_book, price_reports
from dealmill.operators.conform import convert_decimals
from dealmill.operators.offers import filter_discount_offers
from dealmill.queries import sql
from dealmill.queries.defaults import RUN_DATE, RUN_TIME
from dealmill.sources.tables import Sources, Tables
from dealmill.sources.workspace import materialize

log = logging.getLogger(__name__)

PAIRS = sql.price_pairs_sql()


def markdown_depth_by_store(
    spark: SparkSession, data: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the count and depth of active markdowns per store, with a chain-wide rollup."""
    return price_reports.compute_markdown_depth_by_store(
        Sources.of(spark, data).retail_actions, run_date
    )


MARKDOWN_DEPTH_BY_STORE_SQL = f"""
SELECT coalesce(clubnbr::VARCHAR, 'ALL') AS store, count(*) AS pairs, count(DISTINCT itemnbr) AS item_count,
       sum(discount) AS discount_total,
       avg(discount::DOUBLE / base_price::DOUBLE) FILTER (base_price > 0) AS mean_depth
FROM {PAIRS} GROUP BY ROLLUP (clubnbr) HAVING pairs > 0"""


def approx_markdown_quantiles(
    spark: SparkSession, data: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the median and upper quantiles of active clearance discounts, per store and chain-wide."""
    return price_reports.compute_discount_quantiles(
        Sources.of(spark, data).retail_actions, run_date
    )


EXACT_MARKDOWN_QUANTILES_SQL = f"""
SELECT coalesce(clubnbr::VARCHAR, 'ALL') AS store, count(*) AS pairs, quantile_disc(discount, 0.5) AS p50,
       quantile_disc(discount, 0.9) AS p90, quantile_disc(discount, 0.99) AS p99
FROM {PAIRS} GROUP BY ROLLUP (clubnbr) HAVING pairs > 0"""


def top_markdowns_per_store(
    spark: SparkSession, data: Tables, run_date: date = RUN_DATE, n: int = 10
) -> DataFrame:
    """Return the top ``n`` active markdowns by discount for each store's clearance page."""
    return price_reports.get_top_markdowns(
        Sources.of(spark, data).retail_actions, run_date, n
    )


TOP_MARKDOWNS_PER_STORE_SQL = f"""
SELECT clubnbr, row_number() OVER (PARTITION BY clubnbr ORDER BY discount DESC, itemnbr)::INT AS place,
       itemnbr, base_price, markdown_price, discount
FROM (FROM {PAIRS} QUALIFY row_number() OVER (PARTITION BY clubnbr, itemnbr ORDER BY discount DESC) = 1)
QUALIFY place <= 10"""


def clearance_offer_stacking(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find items that have both an active markdown and a broad-reach offer in the same store."""
    sources = Sources.of(spark, data)
    offers = filter_discount_offers(sources.offers, BROADREACH_SOURCES, run_time)
    return price_reports.find_stacked_offers(
        sources.retail_actions, offers, sources.offer_items, run_time.date()
    )


CLEARANCE_OFFER_STACKING_SQL = f"""
SELECT clubnbr, itemnbr, min(markdown_price) AS markdown_price, count(DISTINCT offer_id) AS offer_count,
       max(discount_value) FILTER (discount_type = 'PERCENT_OFF') AS best_percent,
       max(discount_value) FILTER (discount_type <> 'PERCENT_OFF') AS best_amount
FROM {PAIRS} JOIN offer_items ON item_number = itemnbr
JOIN {sql.discount_offers_sql(sql.BROADREACH)} USING (offer_id)
WHERE list_contains(club_list, clubnbr) GROUP BY 1, 2"""


def markdown_base_in_force(spark: SparkSession, data: Tables) -> DataFrame:
    """As-of join each markdown to the single base price in effect on its start date."""
    return price_reports.join_base_price_as_of(Sources.of(spark, data).retail_actions)


MARKDOWN_BASE_IN_FORCE_SQL = """
WITH complete AS (
    FROM retail_actions
    WHERE itemnbr IS NOT NULL AND clubnbr IS NOT NULL AND retailamount IS NOT NULL AND effectivedate IS NOT NULL)
SELECT m.itemnbr, m.clubnbr, m.effectivedate, m.retailamount AS markdown_price, base_price, base_date,
       (base_price::DECIMAL(19, 2) - m.retailamount)::DECIMAL(19, 2) AS discount
FROM (FROM complete WHERE retailtype = 'MD') m
ASOF LEFT JOIN (SELECT itemnbr, clubnbr, effectivedate AS base_date, max(retailamount) AS base_price
                FROM complete WHERE retailtype = 'BP' GROUP BY 1, 2, 3) b
    ON b.itemnbr = m.itemnbr AND b.clubnbr = m.clubnbr AND m.effectivedate >= base_date"""


def price_records_as_float(spark: SparkSession, data: Tables) -> DataFrame:
    """Build nested price records with decimals cast to floats, for consumers without decimal support."""
    return convert_decimals(
        price_reports.build_item_price_records(Sources.of(spark, data).retail_actions)
    )


PRICE_RECORDS_AS_FLOAT_SQL = """
SELECT itemnbr, min(amount) AS lowest,
       coalesce(list_sort(list(DISTINCT amount) FILTER (retailtype = 'BP')), []) AS base_prices,
       CASE WHEN count(markdown) > 0
            THEN {'low': min(markdown), 'high': max(markdown), 'actions': count(markdown)} END AS markdown
FROM (SELECT *, retailamount::VARCHAR::DOUBLE AS amount, CASE WHEN retailtype = 'MD' THEN amount END AS markdown
      FROM retail_actions WHERE itemnbr IS NOT NULL AND retailamount IS NOT NULL)
GROUP BY itemnbr"""


def markdown_depth_model(spark: SparkSession, data: Tables) -> DataFrame:
    """Fit the markdown depth model and return actual and predicted depths for a 20% holdout of item-store pairs."""
    examples = materialize(
        depth_examples(Sources.of(spark, data).retail_actions), "depth-examples"
    )
    model = fit_depth_model(examples.where(~is_held_out()))
    predictions = model.predict(examples.where(is_held_out())).drop("steps")
    log.info("markdown depth model: %s", depth_errors(model, predictions))
    return predictions


TRUE_MARKDOWN_DEPTHS_SQL = """
SELECT itemnbr, clubnbr, 1 - markdown::DOUBLE / base::DOUBLE AS depth, (itemnbr + clubnbr) % 5 = 0 AS held_out
FROM (SELECT itemnbr, clubnbr, max(retailamount) FILTER (retailtype = 'BP') AS base,
             min(retailamount) FILTER (retailtype = 'MD') AS markdown
      FROM retail_actions WHERE itemnbr IS NOT NULL AND clubnbr IS NOT NULL AND retailamount > 0 GROUP BY 1, 2)
WHERE base > markdown"""


def store_price_book(
    spark: SparkSession, data: Tables, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the run date's lowest price per item and store across base prices, markdowns and broad-reach offers."""
    sources = Sources.of(spark, data)
    offers = filter_discount_offers(sources.offers, BROADREACH_SOURCES, run_time)
    return price_book.build_store_price_book(
        sources.retail_actions, offers, sources.offer_items, run_time.date()
    )


POSITIVE_ACTIONS = """(
    SELECT * FROM retail_actions
    WHERE itemnbr IS NOT NULL AND clubnbr IS NOT NULL AND retailamount > 0 AND retailtype IN ('BP', 'MD'))"""
STORE_PRICE_BOOK_SQL = f"""
WITH bases AS (
    SELECT clubnbr, itemnbr, retailamount AS base_price FROM {POSITIVE_ACTIONS}
    WHERE retailtype = 'BP' AND effectivedate <= DATE '{RUN_DATE}'
    QUALIFY row_number() OVER (PARTITION BY clubnbr, itemnbr ORDER BY effectivedate DESC, retailamount DESC) = 1),
candidates AS (
    SELECT bases.*, retailamount::DECIMAL(38, 2) AS price, 'markdown' AS source, NULL AS offer_id
    FROM bases JOIN {POSITIVE_ACTIONS} USING (clubnbr, itemnbr)
    WHERE retailtype = 'MD' AND DATE '{RUN_DATE}' BETWEEN effectivedate AND expirationdate
    UNION ALL
    SELECT bases.*,
           CASE WHEN discount_type <> 'PERCENT_OFF' THEN round(base_price - worth, 2)
                WHEN worth < 100 THEN round(base_price * (100 - worth) * 0.01, 2) END, 'offer', offer_id
    FROM bases JOIN offer_items ON item_number = itemnbr
    JOIN (SELECT *, {sql.DISCOUNT_AS_MONEY} AS worth FROM {sql.discount_offers_sql(sql.BROADREACH)}) USING (offer_id)
    WHERE list_contains(club_list, clubnbr))
SELECT clubnbr, itemnbr, base_price, price::DECIMAL(18, 2) AS best_price, source AS price_source, offer_id
FROM (SELECT * FROM candidates WHERE price > 0 AND price < base_price
      UNION ALL SELECT *, base_price, 'base', NULL FROM bases)
QUALIFY row_number() OVER (PARTITION BY clubnbr, itemnbr ORDER BY price, offer_id NULLS FIRST) = 1"""


def price_timeline(spark: SparkSession, data: Tables) -> DataFrame:
    """Build the price history for each item and store as non-overlapping date ranges."""
    return price_book.build_price_timeline(Sources.of(spark, data).retail_actions)


PRICE_TIMELINE_SQL = f"""
WITH spans AS (SELECT * FROM {POSITIVE_ACTIONS} WHERE effectivedate <= expirationdate),
days AS (SELECT DISTINCT itemnbr, clubnbr, unnest([effectivedate, expirationdate + 1]) AS day FROM spans),
priced AS (
    SELECT d.itemnbr, d.clubnbr, day,
           first(retailamount ORDER BY effectivedate DESC, retailamount DESC) FILTER (retailtype = 'BP') AS base_price,
           min(retailamount) FILTER (retailtype = 'MD') AS markdown_price
    FROM days d LEFT JOIN spans s
      ON s.itemnbr = d.itemnbr AND s.clubnbr = d.clubnbr AND day BETWEEN effectivedate AND expirationdate
    GROUP BY ALL),
turns AS (
    SELECT * FROM priced
    QUALIFY [base_price, markdown_price] IS DISTINCT FROM
            lag([base_price, markdown_price]) OVER (PARTITION BY itemnbr, clubnbr ORDER BY day))
SELECT itemnbr, clubnbr, day AS valid_from, lead(day) OVER (PARTITION BY itemnbr, clubnbr ORDER BY day) - 1 AS valid_to,
       base_price, markdown_price
FROM turns QUALIFY valid_to IS NOT NULL AND coalesce(base_price, markdown_price) IS NOT NULL"""
