"""Payload generation, id assignment, cleaning and co-occurrence analysis for member recommendation lists.

Each row of the ``recommendations`` table holds a member number and comma-separated product ids.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    trim,
    unhex,
    when,
    xxhash64,
)

from dealmill.functions.payloads import (
    PAYLOAD_CIDS,
    TABLE_CIDS,
    build_reco_envelope,
    expand_reco_items,
    listed_products,
    seeded_cid,
    serialize_json,
    split_product_list,
)
from dealmill.operators.catalog import active_products
from dealmill.operators.offers import get_offer_items, build_offer_item_rows
from dealmill.operators.ordering import with_row_numbers
from dealmill.operators.overlap import find_nearest_neighbors, join_pair_attributes
from dealmill.operators.skew import (
    find_hot_keys_by_count,
    skew_aware_join,
    repartition_if_small,
)
from dealmill.sources.workspace import materialize

# Number of hash buckets in the first pass of ``find_frequent_products``; also caps the broadcast row count.
FREQUENCY_BUCKETS = 1 << 16


def assign_cid(
    recommendations: DataFrame, seed: int, bounds: tuple[int, int] = TABLE_CIDS
) -> DataFrame:
    """Add a pseudorandom ``cid`` within ``bounds``. It is deterministic for a given seed and row, but not unique."""
    return recommendations.withColumn(
        "cid", seeded_cid([col("membership_nbr"), col("prod_id")], bounds, seed)
    )


def build_payload_documents(
    recommendations: DataFrame,
    seed: int,
    inner_cid: bool = True,
    features: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return each row's ``membership_nbr`` and a payload ``document`` that omits it. Supports streaming."""
    items = expand_reco_items(split_product_list(col("prod_id")), features)
    document = build_reco_envelope(col("cid"), items, inner_cid)
    return assign_cid(recommendations, seed, PAYLOAD_CIDS).select(
        "membership_nbr", document.alias("document")
    )


def serialize_payloads(
    recommendations: DataFrame,
    seed: int,
    inner_cid: bool = True,
    indented: bool = False,
    features: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the ``build_payload_documents`` payloads as JSON strings in ``document``. Supports streaming.

    Only the cid and product ids differ between documents, so a template is serialized once and each
    row's values are substituted into it. This avoids formatting fifteen constant features for every item.
    """
    product_placeholder = "<product>"
    cid_placeholder = 2**63 - 1

    def build_template(item_count: int) -> Column:
        placeholder_items = expand_reco_items(
            array_repeat(lit(product_placeholder), item_count), features
        )
        return serialize_json(
            build_reco_envelope(lit(cid_placeholder), placeholder_items, inner_cid),
            indented,
        )

    def substitute_cid(template: str) -> Column:
        return replace(
            lit(template), lit(str(cid_placeholder)), col("cid").cast("string")
        )

    empty_template, two_item_template = (
        recommendations.sparkSession.range(0, 1, numPartitions=1)
        .select(build_template(0), build_template(2))
        .first()
    )
    prefix, separator, suffix = two_item_template.split(product_placeholder)
    # JSON escaping never adds or removes commas, so the whole list can be escaped at once, as ["..."].
    escaped_list = to_json(array("prod_id"))
    products_json = replace(
        substring(escaped_list, 3, length(escaped_list) - 4), lit(","), lit(separator)
    )
    rendered = concat(substitute_cid(prefix), products_json, lit(suffix))
    document = when(col("prod_id").isNull(), substitute_cid(empty_template)).otherwise(
        rendered
    )
    return assign_cid(recommendations, seed, PAYLOAD_CIDS).select(
        document.alias("document")
    )


def summarize_product_deliveries(documents: DataFrame) -> DataFrame:
    """Compute the entry count, document count and best position for each product ``p`` in parsed documents."""
    products = col("data.items.p")
    # Append the distinct products to each list so that a single pass counts both entries and documents.
    combined_products = concat(products, array_distinct(products))
    product_lists = documents.select(
        size(products).alias("length"), combined_products.alias("products")
    )
    is_entry = col("index") < col("length")
    return (
        product_lists.select("length", posexplode_outer("products").alias("index", "p"))
        .where(col("index").isNotNull())
        .groupBy("p")
        .agg(
            count_if(is_entry).alias("entries"),
            count_if(~is_entry).alias("documents"),
            (F.min("index") + 1).alias("best_position"),
        )
    )


def count_lists_per_member(recommendations: DataFrame) -> DataFrame:
    """Count the recommendation lists for each non-null member number."""
    valid_rows = recommendations.where(col("membership_nbr").isNotNull())
    return valid_rows.groupBy("membership_nbr").agg(count("*").alias("lists"))


def assign_sequential_cids(members: DataFrame, existing_cids: DataFrame) -> DataFrame:
    """Assign consecutive cids, after the highest in ``existing_cids``, to members that do not have one.

    ``members`` must be distinct. They are numbered in hash order, so a cid does not reveal the member number.
    """
    new_members = members.select("membership_nbr").join(
        existing_cids, "membership_nbr", "left_anti"
    )
    numbered = with_row_numbers(
        new_members, [], [xxhash64("membership_nbr"), "membership_nbr"], "number"
    )
    max_cid = existing_cids.agg(coalesce(F.max("cid"), lit(0))).scalar()
    return numbered.select("membership_nbr", (max_cid + col("number")).alias("cid"))


def clean_lists(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each active product in every list, preserving order.

    Lists are grouped by a hash of their text and joined back, so rows need no id and duplicate lists
    do not accumulate in one group.
    """
    hashed_lists = repartition_if_small(recommendations).select(
        "membership_nbr",
        unhex(sha2(coalesce("prod_id", lit("")), 256)).alias("digest"),
        listed_products(col("prod_id")).alias("pieces"),
    )
    entries = hashed_lists.select(
        "digest", posexplode(array_distinct("pieces")).alias("position", "prod_id")
    )
    cleaned_lists = (
        skew_aware_join(
            entries, active_products(products).distinct(), "prod_id", "left_semi"
        )
        .groupBy("digest")
        .agg(
            sort_array(collect_set(struct("position", "prod_id")))["prod_id"].alias(
                "kept"
            )
        )
    )
    list_sizes = hashed_lists.select(
        "membership_nbr", "digest", size("pieces").alias("listed")
    )
    return skew_aware_join(list_sizes, cleaned_lists, "digest", "left").select(
        "membership_nbr",
        concat_ws(",", "kept").alias("prod_id"),
        "listed",
        coalesce(array_size("kept"), lit(0)).alias("kept"),
    )


def member_products(recommendations: DataFrame) -> DataFrame:
    """Return one row per member and product, with its 1-based ``best_position`` across the member's lists."""
    entries = recommendations.where(col("membership_nbr").isNotNull()).select(
        "membership_nbr",
        posexplode(split_product_list(col("prod_id"))).alias("index", "piece"),
    )
    return (
        entries.withColumn("product_id", trim("piece"))
        .where(col("product_id") != "")
        .groupBy("membership_nbr", "product_id")
        .agg((F.min("index") + 1).alias("best_position"))
    )


def find_recommended_on_offer(
    recommendations: DataFrame,
    offers: DataFrame,
    grants: DataFrame,
    items: DataFrame,
    lookup: DataFrame,
) -> DataFrame:
    """Find recommended products covered by an offer granted to the same member."""
    offer_products = build_offer_item_rows(
        get_offer_items(offers, items), lookup
    ).where(col("productId") != "")
    offer_products = materialize(
        offer_products.select(
            "offer_id", col("productId").alias("product_id")
        ).distinct(),
        "covers",
    )
    member_id = trim("membership_id")
    member_number = member_id.try_cast("bigint")
    return (
        skew_aware_join(grants, offer_products, "offer_id")
        .where(member_number.cast("string") == member_id)
        .select(member_number.alias("membership_nbr"), "product_id", "offer_id")
        .join(member_products(recommendations), ["membership_nbr", "product_id"])
        .groupBy("membership_nbr", "product_id", "best_position")
        .agg(
            count_distinct("offer_id").alias("offer_count"),
            F.min("offer_id").alias("first_offer_id"),
        )
    )


def find_co_recommended_products(
    recommendations: DataFrame, n: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each product, find the ``n`` other products most often recommended to the same members.

    Pairs far outnumber list entries, so product ids are encoded as integers to reduce shuffle size.
    The encoding preserves id order, so tie-breaking is unchanged.
    """
    memberships = materialize(
        member_products(recommendations)
        .drop("best_position")
        .toDF("member", "product_id"),
        "member-products",
    )
    common_products = materialize(
        memberships.groupBy("product_id").count().where(col("count") >= min_shared),
        "common-products",
    )
    product_index = materialize(
        with_row_numbers(common_products, [], ["product_id"], "subject").select(
            "subject", "product_id"
        ),
        "numbers",
    )

    def find_hot_products() -> DataFrame:
        return materialize(
            find_hot_keys_by_count(common_products, ["product_id"], col("count")),
            "hot-products",
        )

    indexed = skew_aware_join(
        memberships, product_index, "product_id", known_hot=find_hot_products
    )
    encoded_memberships = materialize(indexed.select("member", "subject"), "holdings")
    neighbors = find_nearest_neighbors(
        encoded_memberships, n, min_shared, source=memberships
    ).toDF("a", "place", "b", "shared_members")
    return join_pair_attributes(neighbors, product_index).selectExpr(
        "product_id_a AS product_id",
        "place",
        "product_id_b AS other_product_id",
        "shared_members",
    )


def find_frequent_products(
    recommendations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find products that appear in at least a ``min_support`` fraction of all lists, with their list counts.

    The first pass counts into a fixed number of hash buckets, like one row of a count-min sketch. A frequent
    product must fall in a frequent bucket, so the second pass computes exact counts for only those products,
    and the long tail of the catalog is never shuffled.
    """
    is_frequent = (
        col("lists")
        >= recommendations.agg(count("*") * lit(Decimal(str(min_support)))).scalar()
    )
    entries = recommendations.select(
        explode(array_distinct(listed_products(col("prod_id")))).alias("product_id")
    )
    entries = entries.withColumn(
        "bucket", pmod(xxhash64("product_id"), lit(FREQUENCY_BUCKETS))
    )
    frequent_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("lists")).where(is_frequent)
    )
    candidates = entries.join(broadcast(frequent_buckets), "bucket", "left_semi")
    return (
        candidates.groupBy("product_id")
        .agg(count("*").alias("lists"))
        .where(is_frequent)
    )
