"""Step-by-step queries for building recommendation documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions import payloads
from dealmill.operators import recommendations
from dealmill.operators.skew import repartition_if_small
from dealmill.queries.defaults import SEED
from dealmill.sources.tables import Sources


def _load_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.in_folder(spark, data_dir).recommendations


def assign_cid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each recommendation list a random ``cid`` for its document."""
    return recommendations.assign_cid(
        _load_recommendations(spark, data_dir), SEED, payloads.PAYLOAD_CIDS
    )


def split_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comma-separated product list into an array, without trimming or filtering."""
    products = payloads.split_product_list(col("prod_id"))
    return _load_recommendations(spark, data_dir).select(
        "membership_nbr", products.alias("products")
    )


SPLIT_PRODUCT_LIST_SQL = """
SELECT membership_nbr, coalesce(string_split(prod_id, ','), []) AS products FROM recommendations"""


def expand_reco_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product list to an array of item structs with constant feature values."""
    items = payloads.expand_reco_items(col("products"))
    return split_product_list(spark, data_dir).select(
        "membership_nbr", items.alias("items")
    )


EXPAND_RECO_ITEMS_SQL = f"""
SELECT membership_nbr, list_transform(products, lambda piece: {{
    'ipi': 24e0, 'lpq': 1e0, 'tot_ord': 7, 'id': '155024682', 'g1': 0.15842e0, 'pb1': 0.15842e0, 'qP': 1,
    'p': piece, 'src': 1, 'bvId': '155024682', 'ptc': 'PT1323014', 'lpd': '20240707', 'b1': 0.15842e0,
    'g2': 0.15839e0, 'ipi1': 16.75e0, 'g3': 0.070629999e0}}) AS items
FROM ({SPLIT_PRODUCT_LIST_SQL})"""


def build_reco_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full document for each recommendation list as nested columns."""
    return recommendations.build_payload_documents(
        _load_recommendations(spark, data_dir), SEED
    ).select("document.*")


def serialize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each recommendation document to a JSON string."""
    documents = recommendations.build_payload_documents(
        repartition_if_small(_load_recommendations(spark, data_dir)), SEED
    )
    return documents.select(payloads.serialize_json(col("document")).alias("document"))
