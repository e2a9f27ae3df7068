"""Set overlap and similarity between subjects (offers, products), based on their shared members.

The operators take ``memberships``: distinct, non-null rows of ``subject`` and ``member``. Generating all
subject pairs for a member is quadratic, and some members (trial accounts) belong to a large fraction of all
subjects, so each operator first prunes the pairs that cannot qualify.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    xxhash64,
)

from dealmill.operators.ordering import top_n_per_group
from dealmill.operators.skew import skew_aware_join, repartition_for_fanout
from dealmill.sources.workspace import materialize

# Maximum array length for generating pairs within one row. A member with more subjects is treated as a hot key.
TILE_SIZE = 256
# MinHash bands and hashes per band. A pair with a Jaccard index of 0.8 collides in some band 99.8% of the time.
BANDS, BAND_HASHES = 16, 5


def _generate_pairs_per_member(memberships: DataFrame, source: DataFrame) -> DataFrame:
    """Generate subject pairs ``a < b`` for each member. The input must not contain hot members."""
    by_member = repartition_for_fanout(memberships, ["member"], source).groupBy(
        "member"
    )
    subject_lists = by_member.agg(sort_array(collect_list("subject")).alias("subjects"))
    exploded = subject_lists.select(
        "subjects", posexplode("subjects").alias("index", "a")
    )
    return exploded.select(
        "a", explode(F.slice("subjects", col("index") + 2, size("subjects"))).alias("b")
    )


def generate_tiled_pairs(
    df: DataFrame, group_cols: Sequence[str], tile: int = TILE_SIZE
) -> DataFrame:
    """Generate subject pairs ``a < b`` within each group that remains after pruning.

    Large groups are hashed into tiles of about ``tile`` subjects, and the tile pairs are
    distributed across all tasks. No row holds more than two tiles.
    """
    group_sizes = df.groupBy(*group_cols).count().where(col("count") > 1)
    with_tile_counts = skew_aware_join(
        df,
        group_sizes.select(*group_cols, ceil(col("count") / tile).alias("tiles")),
        group_cols,
    )
    tiles = with_tile_counts.groupBy(
        *group_cols, "tiles", pmod(xxhash64("subject"), "tiles").alias("tile")
    ).agg(collect_list("subject").alias("subjects"))
    replicated_tiles = tiles.select(
        *group_cols,
        col("tile").alias("home"),
        col("subjects").alias("visitors"),
        explode(sequence("tile", col("tiles") - 1)).alias("tile"),
    )
    return (
        repartition_for_fanout(
            replicated_tiles.join(tiles, [*group_cols, "tile"]),
            [*group_cols, "home", "tile"],
            source=df,
        )
        .select(
            (col("home") != col("tile")).alias("apart"),
            "subjects",
            explode("visitors").alias("x"),
        )
        .select("apart", "x", explode("subjects").alias("y"))
        .where(col("apart") | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``attributes``, keyed by ``subject``, to both sides of each pair with the suffixes ``_a`` and ``_b``.

    Materialize ``attributes`` first: it is read twice, and a scan lets adaptive execution split a hot subject.
    """
    for side in ("a", "b"):
        column_mapping = {
            name: side if name == "subject" else f"{name}_{side}"
            for name in attributes.columns
        }
        pairs = pairs.join(attributes.withColumnsRenamed(column_mapping), side, how)
    return pairs


def _add_deferred_counts(
    pair_counts: DataFrame,
    deferred: DataFrame,
    hot_memberships: DataFrame,
    minimum: int,
) -> DataFrame:
    """Add shared deferred members to the counts of the pairs that can still reach ``minimum``.

    When deferral applies, a subject with no deferred members has no hot members, so its counts are already final.
    """
    deferred_lists = materialize(
        deferred.groupBy("subject").agg(collect_list("member").alias("deferred")),
        "deferred",
    )
    empty_array = array().cast(deferred_lists.schema["deferred"].dataType)
    deferred_members = coalesce(array_union("deferred_a", "deferred_b"), empty_array)
    probes = (
        join_pair_attributes(pair_counts, deferred_lists, "left")
        # This filter depends only on side a, so it prunes pairs before the join to side b.
        .where((col("shared") >= minimum) | isnotnull("deferred_a"))
        .where(col("shared") + size(deferred_members) >= minimum)
        .select("a", "b", "shared", explode_outer(deferred_members).alias("member"))
    )
    for side in ("a", "b"):
        membership_flags = hot_memberships.select(
            col("subject").alias(side), "member", lit(True).alias(f"in_{side}")
        )
        probes = probes.join(membership_flags, [side, "member"], "left")
    return probes.groupBy("a", "b").agg(
        (F.max("shared") + count_if(col("in_a") & col("in_b"))).alias("shared")
    )


def shared_members(
    memberships: DataFrame,
    minimum: int,
    tile: int = TILE_SIZE,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return all subject pairs ``a < b`` with at least ``minimum`` shared members, with exact counts.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With members ordered globally by descending
    degree, two subjects that share ``minimum`` members must share one outside the top ``minimum - 1`` of
    either. Each subject therefore defers that many hot members: they generate no candidate pairs and are only
    looked up for existing candidates. ``memberships`` is read several times, so materialize it first.

    Pair generation parallelism scales with the size of ``memberships``, or of ``source``, its unencoded form, if given.
    """
    source = memberships if source is None else source
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    hot_members = materialize(degrees.where(col("degree") > tile), "busy-members")
    if hot_members.isEmpty():
        return _count_pairs(_generate_pairs_per_member(memberships, source)).where(
            col("shared") >= minimum
        )

    eligible_subjects = (
        memberships.groupBy("subject")
        .count()
        .where(col("count") >= minimum)
        .select("subject")
    )
    hot_memberships = skew_aware_join(memberships, hot_members, "member")
    # Avoid a semi join: Spark would push it below the previous join and shuffle all memberships.
    hot_memberships = materialize(
        skew_aware_join(
            hot_memberships, eligible_subjects, "subject", hot_in=memberships
        ),
        "busy-holdings",
    )
    deferred = top_n_per_group(
        hot_memberships, ["subject"], [desc("degree"), "member"], minimum - 1
    )
    hot_prefix = materialize(
        hot_memberships.join(deferred, ["subject", "member"], "left_anti"), "proposing"
    )
    cold_memberships = skew_aware_join(memberships, hot_members, "member", "left_anti")
    pairs = _generate_pairs_per_member(cold_memberships, source).unionByName(
        generate_tiled_pairs(hot_prefix, ["member"], tile)
    )
    return _add_deferred_counts(
        _count_pairs(pairs), deferred, hot_memberships, minimum
    ).where(col("shared") >= minimum)


def find_nearest_neighbors(
    memberships: DataFrame, n: int, minimum: int, source: DataFrame | None = None
) -> DataFrame:
    """Return each subject's top ``n`` neighbors by shared member count, with their rank in ``place``."""
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("subject", "other")
    neighbors = shared_members(memberships, minimum, source=source).select(
        both_directions, "shared"
    )
    nearest = top_n_per_group(neighbors, ["subject"], [desc("shared"), "other"], n)
    return nearest.select("subject", "place", "other", "shared")


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard index: intersection size divided by union size."""
    return intersection_size / (size_a + size_b - intersection_size)


def compute_overlaps(memberships: DataFrame, minimum: int) -> DataFrame:
    """Return the pairs from ``shared_members`` with both subject sizes and their Jaccard index."""
    sizes = materialize(
        memberships.groupBy("subject").agg(count("*").alias("members")), "sizes"
    )
    pairs = join_pair_attributes(shared_members(memberships, minimum), sizes)
    similarity = jaccard(col("shared"), col("members_a"), col("members_b"))
    return pairs.select(
        "a", "b", "shared", "members_a", "members_b", similarity.alias("jaccard")
    )


def _compute_signatures(memberships: DataFrame, min_members: int) -> DataFrame:
    """Compute each subject's member count, 320-bit member set ``fingerprint`` and MinHash ``bands``.

    Min and XOR support partial aggregation, so a large subject's members are never collected. A band's hashes
    are computed on separate rows and combined afterwards, because a single aggregation over all of them
    generates a method too large for the JVM to compile.
    """
    band_cols = [f"band_{band}" for band in range(BANDS)]
    min_hashes = (
        memberships.withColumn("draw", explode(lit(list(range(BAND_HASHES)))))
        .withColumn("digest", xxhash64("draw", "member"))
        .groupBy("subject", "draw")
        .agg(
            count("*").alias("members"),
            bit_xor("digest").alias("checksum"),
            *(
                expr(f"min(xxhash64(digest, {seed}))").alias(band)
                for seed, band in enumerate(band_cols)
            ),
        )
    )
    return (
        min_hashes.where(col("members") >= min_members)
        .groupBy("subject", "members")
        .agg(
            sort_array(collect_list("checksum")).alias("fingerprint"),
            array(*map(bit_xor, band_cols)).alias("bands"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, sizes: DataFrame, memberships: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidates whose exact Jaccard index meets ``threshold``, pruning by size ratio first."""
    size_a = col("members_a")
    size_b = col("members_b")
    has_similar_size = least(size_a, size_b) / greatest(size_a, size_b) >= threshold
    eligible_pairs = materialize(
        join_pair_attributes(candidates, sizes).where(has_similar_size), "candidates"
    )
    memberships_a = skew_aware_join(
        memberships.withColumnRenamed("subject", "a"), eligible_pairs, "a"
    )
    memberships_b = skew_aware_join(
        memberships.withColumnRenamed("subject", "b"),
        eligible_pairs.select("b").distinct(),
        "b",
        "left_semi",
    )
    return (
        memberships_a.join(memberships_b, ["b", "member"])
        .groupBy("a", "b", size_a, size_b)
        .agg(count("*").alias("shared"))
        .select("a", "b", jaccard(col("shared"), size_a, size_b).alias("jaccard"))
        .where(col("jaccard") >= threshold)
    )


def find_near_duplicates(
    memberships: DataFrame, threshold: float = 0.8, min_members: int = 10
) -> DataFrame:
    """Find subject pairs ``a < b`` whose member sets have a ``jaccard`` index of at least ``threshold``.

    Exact duplicates are always found by fingerprint, and only one representative per group enters the similarity
    search. Other candidates come from MinHash banding and are then verified. Reported indexes are therefore
    exact, but the false negative rate is about 1 in 500 at 0.8, and higher at lower similarities.
    """
    signatures = materialize(
        _compute_signatures(memberships, min_members), "signatures"
    )
    canonical_ids = signatures.groupBy("fingerprint").agg(
        F.min("subject").alias("original")
    )
    with_canonical_ids = materialize(
        skew_aware_join(signatures, canonical_ids, "fingerprint"), "copies"
    )
    representatives = with_canonical_ids.where(col("subject") == col("original"))

    buckets = representatives.select("subject", explode("bands").alias("bucket"))
    sizes = representatives.select("subject", "members")
    similar_pairs = _verify_candidates(
        generate_tiled_pairs(buckets, ["bucket"]).distinct(),
        sizes,
        memberships,
        threshold,
    )

    duplicate_mapping = with_canonical_ids.select(
        col("original").alias("subject"), col("subject").alias("copy")
    )
    expanded_pairs = join_pair_attributes(similar_pairs, duplicate_mapping).select(
        least("copy_a", "copy_b").alias("a"),
        greatest("copy_a", "copy_b").alias("b"),
        "jaccard",
    )
    identical_pairs = generate_tiled_pairs(
        with_canonical_ids.select("subject", "original"), ["original"]
    )
    return expanded_pairs.unionByName(identical_pairs.withColumn("jaccard", lit(1.0)))
