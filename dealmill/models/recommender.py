"""Recommend products to members using collaborative filtering on their product lists.

Implements item-based top-N recommendation (Deshpande and Karypis, 2004): a product's neighbours are those it
co-occurs with most often, and each product a member owns adds to its neighbours' scores. Popularity breaks
ties and backfills the results, so every member gets a full list as long as enough unowned products remain.

Throughout this module, ``interactions`` holds distinct (``membership_nbr``, ``product_id``) rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    some,
    struct,
    transform,
    when,
)

from dealmill.functions.payloads import listed_products
from dealmill.operators.ordering import with_row_numbers, top_n_per_group
from dealmill.operators.overlap import find_nearest_neighbors
from dealmill.operators.skew import (
    repartition_by_row_count,
    skew_aware_join,
    materialize_if_large,
)
from dealmill.sources.workspace import materialize

PAIR_KEY = ["membership_nbr", "product_id"]
NUM_RECOMMENDATIONS = 10
# Neighbourhood size. Scoring cost grows linearly with it, and larger values barely improve the hit rate.
NUM_NEIGHBOURS = 10
# Fixed-point scale for scores. Summing integers makes the result independent of aggregation order.
VOTE_SCALE = 10**9
# Popularity score of the top product. Kept small so that it only matters when neighbour scores are inconclusive.
POPULARITY_VOTE = VOTE_SCALE // 100
# Approximate number of candidate rows per owned product, excluding neighbours. Only used to size partitions.
BASE_VOTES = 3


def split_for_evaluation(
    product_lists: DataFrame, num_folds: int = 5, min_products: int = 5
) -> DataFrame:
    """Explode each member's list (max by ``prod_id``) into interactions, flagging test rows as ``held_out``.

    The first product is held out for members whose id is divisible by ``num_folds`` and who have at least
    ``min_products`` products.
    """
    deduplicated = (
        product_lists.dropna()
        .groupBy("membership_nbr")
        .agg(F.max("prod_id").alias("prod_id"))
    )
    products = deduplicated.select(
        "membership_nbr",
        array_distinct(listed_products(col("prod_id"))).alias("products"),
    )
    is_test_member = (col("membership_nbr") % num_folds == 0) & (
        size("products") >= min_products
    )
    return products.select(
        "membership_nbr",
        is_test_member.alias("is_tested"),
        posexplode("products").alias("index", "product_id"),
    ).select(*PAIR_KEY, (col("is_tested") & (col("index") == 0)).alias("held_out"))


def _vote(rank: Column, weight: Column) -> Column:
    return struct(
        rank.cast("bigint").alias("rank"), weight.cast("bigint").alias("vote")
    )


class Recommender(NamedTuple):
    """A fitted recommender. Products are keyed internally by popularity ``rank``, which is cheaper than the id.

    ``products`` maps ``product_id`` to ``rank``; ``owned`` holds the training interactions keyed by rank;
    ``neighbours`` maps each rank to its neighbours (``other``) and their similarity weights (``vote``).
    """

    products: DataFrame
    owned: DataFrame
    neighbours: DataFrame

    def _popular_votes(self, n: int) -> Column:
        """Score the n + k most popular products for a member who owns k, so that at least n are unowned.

        The member's first row (``turn`` is the row number) emits the top n + 1, and each later row emits the next.
        """
        row_number = col("turn")
        catalog_size = self.products.count()
        ranks = sequence(
            when(row_number == 1, 1).otherwise(row_number + n), row_number + n
        )
        valid_ranks = F.filter(ranks, lambda rank: rank <= catalog_size)
        return transform(valid_ranks, lambda rank: _vote(rank, POPULARITY_VOTE / rank))

    def _best(
        self, owned: DataFrame, estimated_rows: int, n: int, *candidate_cols: str
    ) -> DataFrame:
        """Return each member's top ``n`` products by the sum of popularity and ``candidate_cols`` scores.

        Rows are repartitioned by member before exploding to about ``estimated_rows`` candidates, so the
        aggregation and ranking need no further shuffle.
        """
        row_number = F.row_number().over(
            Window.partitionBy("membership_nbr").orderBy("rank")
        )
        partitioned = repartition_by_row_count(
            owned, ["membership_nbr"], estimated_rows
        ).withColumn("turn", row_number)
        # Give owned products a null score so that the same aggregation can flag them for exclusion.
        candidates = concat(
            array(_vote(col("rank"), lit(None))),
            self._popular_votes(n),
            *candidate_cols
        )
        grouped = partitioned.select("membership_nbr", inline(candidates)).groupBy(
            "membership_nbr", "rank"
        )
        scores = grouped.agg(
            F.sum("vote").alias("votes"), some(col("vote").isNull()).alias("owned")
        )
        top_n = top_n_per_group(
            scores.where(~col("owned")), ["membership_nbr"], [desc("votes"), "rank"], n
        )
        score = (col("votes") / VOTE_SCALE).alias("score")
        recommendations = skew_aware_join(
            materialize_if_large(top_n, "suggestions"), self.products, "rank"
        )
        return recommendations.select("membership_nbr", "place", "product_id", score)

    def suggest(self, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Recommend the top ``n`` unowned products for each member, ranked by ``place``."""
        candidate = _vote(col("other"), col("vote"))
        row_count = self.owned.count()
        neighbour_lists = materialize(
            self.neighbours.groupBy("rank").agg(
                collect_list(candidate).alias("ballot")
            ),
            "ballots",
        )
        max_neighbours = neighbour_lists.agg(F.max(size("ballot"))).first()[0] or 0
        owned = skew_aware_join(
            self.owned, neighbour_lists, "rank", "left", size=row_count
        )
        owned = owned.withColumn("ballot", coalesce("ballot", array()))
        return self._best(owned, row_count * (max_neighbours + BASE_VOTES), n, "ballot")

    def suggest_popular(
        self, members: DataFrame, n: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Recommend the ``n`` most popular unowned products for each of ``members``, as a baseline."""
        owned = materialize_if_large(
            self.owned.join(members, "membership_nbr", "left_semi"), "owned"
        )
        return self._best(owned, owned.count() * BASE_VOTES, n)


def fit_recommender(
    interactions: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> Recommender:
    """Fit the recommender. A neighbour's weight is the fraction of a product's members who also own it."""
    member_counts = interactions.groupBy("product_id").agg(count("*").alias("members"))
    products = materialize(
        with_row_numbers(member_counts, [], [desc("members"), "product_id"], "rank"),
        "products",
    )
    owned = materialize(
        skew_aware_join(interactions, products, "product_id").select(
            "membership_nbr", "rank"
        ),
        "owned",
    )
    neighbours = find_nearest_neighbors(
        owned.toDF("member", "subject"), num_neighbours, minimum=2
    )
    neighbours = neighbours.withColumnRenamed("subject", "rank")
    similarity = (col("shared") / col("members") * VOTE_SCALE).cast("bigint")
    weights = neighbours.join(products, "rank").select(
        "rank", "other", similarity.alias("vote")
    )
    return Recommender(
        products.select("product_id", "rank"), owned, materialize(weights, "neighbours")
    )


def hit_rates(
    model: Recommender, held_out: DataFrame, recommendations: DataFrame
) -> dict[str, float | None]:
    """Compute the hit rate on held-out interactions for ``recommendations`` and for the popularity baseline."""
    predictions_by_metric = {
        "model_hit_rate": recommendations,
        "baseline_hit_rate": model.suggest_popular(held_out),
    }
    hits = held_out
    for metric, predictions in predictions_by_metric.items():
        hits = hits.join(
            predictions.select(*PAIR_KEY, lit(1).alias(metric)), PAIR_KEY, "left"
        ).fillna({metric: 0})
    rates = (avg(metric).alias(metric) for metric in predictions_by_metric)
    return hits.agg(count("*").alias("held_out"), *rates).first().asDict()
