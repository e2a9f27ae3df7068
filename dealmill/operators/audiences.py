"""Audience membership, size and reach for personalized offers.

``grants`` is the ``member_offers`` table, the largest and most skewed input. Where possible, it is
pre-aggregated by offer before joins. ``offers`` is expected to be filtered by the caller.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    sort_array,
    struct,
    substring_index,
    trim,
)

from dealmill.functions.offers import AUDIENCE_THRESHOLD, audience_tier, is_member_id
from dealmill.operators.offers import get_offer_items, semi_join_offer_ids
from dealmill.operators.ordering import with_row_numbers, with_running_totals
from dealmill.operators.skew import skew_aware_join, repartition_for_fanout
from dealmill.sources.workspace import materialize

PAGE_SIZE = 1000
# 2**13 registers estimate a distinct count with a standard error of about 1.1%.
SKETCH_BITS = 13
TOTAL = "ALL"


def filter_valid_grants(grants: DataFrame) -> DataFrame:
    """Keep grants with a valid member id and trim the id."""
    valid_grants = grants.where(is_member_id(col("membership_id")))
    return valid_grants.withColumn("membership_id", trim("membership_id"))


def join_member_offers(grants: DataFrame, offers: DataFrame) -> DataFrame:
    """Inner join ``grants`` to ``offers`` on ``offer_id``."""
    return skew_aware_join(grants, offers, "offer_id")


def holdings(grants: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the distinct (offer, member) pairs for ``offers``, excluding invalid member ids."""
    return semi_join_offer_ids(filter_valid_grants(grants), offers).distinct()


def count_members_per_offer(grants: DataFrame) -> DataFrame:
    """Count grant rows per offer as ``number_of_members``, including duplicates and invalid ids."""
    return grants.groupBy("offer_id").agg(count("*").alias("number_of_members"))


def audience_sizes(grants: DataFrame, offers: DataFrame) -> DataFrame:
    """Return ``number_of_members`` for each of ``offers`` with at least one grant. Supports streaming input."""
    return count_members_per_offer(grants).join(
        offers.select("offer_id"), "offer_id", "left_semi"
    )


def split_audience_tiers(
    sizes: DataFrame, threshold: int = AUDIENCE_THRESHOLD
) -> DataFrame:
    """Add a ``tier`` column based on audience size."""
    return sizes.withColumn("tier", audience_tier(col("number_of_members"), threshold))


def rank_by_audience(sizes: DataFrame) -> DataFrame:
    """Add ``size_rank``: 1 plus the number of offers with a smaller audience.

    Only distinct sizes are ranked; N grants produce fewer than sqrt(2N) distinct sizes.
    """
    size = col("number_of_members")
    histogram = sizes.groupBy(size).agg(count("*").alias("offers"))
    cumulative = with_running_totals(
        histogram, [], [size], {"up_to": col("offers")}, slice_by=floor(log2(size))
    )
    ranks = cumulative.select(
        size, (col("up_to") - col("offers") + 1).alias("size_rank")
    )
    return sizes.join(ranks, "number_of_members").select(*sizes.columns, "size_rank")


def sort_offers_by_audience(sizes: DataFrame) -> DataFrame:
    """Sort by ascending audience size, breaking ties by offer id."""
    return sizes.orderBy("number_of_members", "offer_id")


def audience_pages(
    grants: DataFrame, offers: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each offer's distinct, untrimmed member ids in ascending order, ``page_size`` per page.

    Row numbering for large audiences is distributed across tasks, and no collected array exceeds one page.
    """
    member_ids = semi_join_offer_ids(
        grants.where(col("membership_id").isNotNull()), offers
    ).distinct()
    numbered = with_row_numbers(member_ids, ["offer_id"], ["membership_id"], "position")
    page, page_count = (
        ceil(col(name) / page_size).cast("int")
        for name in ("position", "position_total")
    )
    return numbered.groupBy(
        "offer_id", page.alias("page"), page_count.alias("pages")
    ).agg(
        count("*").cast("int").alias("member_count"),
        sort_array(collect_list("membership_id")).alias("members"),
    )


def member_wallets(grants: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per member with their offers, sorted by earliest expiry."""
    member_offers = join_member_offers(
        filter_valid_grants(grants), offers.select("offer_id", "end_datetime")
    )
    wallets = member_offers.groupBy("membership_id").agg(
        sort_array(collect_set(struct("end_datetime", "offer_id"))).alias("wallet")
    )
    return wallets.select(
        "membership_id",
        col("wallet.offer_id").alias("offer_ids"),
        F.size("wallet").alias("offer_count"),
        col("wallet")[0]["end_datetime"].alias("next_expiry"),
    )


def stacked_offers(grants: DataFrame, offers: DataFrame, items: DataFrame) -> DataFrame:
    """Find (member, item) pairs where the member has two or more offers on the item.

    Most items belong to a single offer and cannot stack. Filtering them out first also removes most offers,
    which limits the fan-out when grants are joined to offer items.
    """
    offer_items = materialize(
        get_offer_items(offers, items).select("offer_id", "item_number").distinct(),
        "covers",
    )
    multi_offer_items = (
        offer_items.groupBy("item_number").count().where(col("count") > 1)
    )
    stackable_offer_items = skew_aware_join(
        offer_items, multi_offer_items, "item_number", "left_semi"
    )
    return (
        join_member_offers(filter_valid_grants(grants), stackable_offer_items)
        .groupBy("membership_id", "item_number")
        .agg(sort_array(collect_set("offer_id")).alias("offer_ids"))
        .withColumn("offer_count", F.size("offer_ids"))
        .where(col("offer_count") > 1)
    )


def audience_sketches(grants: DataFrame) -> DataFrame:
    """Compute each offer's count of valid ``grants`` and a HyperLogLog ``sketch`` of its members.

    A sketch is a few kilobytes at most, and sketches merge without double-counting members.
    """
    return (
        filter_valid_grants(grants)
        .groupBy("offer_id")
        .agg(
            count("*").alias("grants"),
            hll_sketch_agg("membership_id", SKETCH_BITS).alias("sketch"),
        )
    )


def _estimate_reach() -> Column:
    return coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0)).alias(
        "member_reach"
    )


def store_reach(grants: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the offers that list each store and estimate the distinct members those offers reach."""
    offer_sketches = offers.select("offer_id", "club_list").join(
        audience_sketches(grants), "offer_id", "left"
    )
    return (
        repartition_for_fanout(offer_sketches, ["offer_id"], source=grants)
        .select("sketch", explode(array_distinct("club_list")).alias("club_number"))
        .where(col("club_number").isNotNull())
        .groupBy("club_number")
        .agg(count("*").alias("offer_count"), _estimate_reach())
    )


def monthly_reach(grants: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate grants and estimated reach by source and start month, with subtotals and a grand total."""
    offer_months = offers.where(col("start_datetime").isNotNull()).select(
        "offer_id",
        "offer_source",
        substring_index(col("start_datetime").cast("string"), "-", 2).alias(
            "start_month"
        ),
    )
    monthly_stats = (
        offer_months.join(audience_sketches(grants), "offer_id")
        .groupBy("offer_source", "start_month")
        .agg(F.sum("grants").alias("grants"), hll_union_agg("sketch").alias("sketch"))
    )
    totals = monthly_stats.cube("offer_source", "start_month").agg(
        F.sum("grants").alias("grants"), _estimate_reach()
    )
    return totals.fillna(TOTAL, ["offer_source", "start_month"])
