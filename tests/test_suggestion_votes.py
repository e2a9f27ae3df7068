"""Tests for vote aggregation in the recommender."""

import re

from dealmill.models.recommender import VOTE_SCALE, Recommender
from dealmill.operators import skew
from tests.tables import make_df, rows_of


def test_votes_are_exploded_only_after_last_shuffle(spark, monkeypatch, written_plans):
    monkeypatch.setattr(skew, "ROWS_IN_MEMORY", 3)
    monkeypatch.setattr(skew, "SMALL_SCAN_BYTES", 0)
    half = VOTE_SCALE // 2
    model = Recommender(
        products=make_df(
            spark, "product_id string, rank bigint", list(zip("abcde", range(1, 6)))
        ),
        owned=make_df(
            spark,
            "membership_nbr bigint, rank bigint",
            [(1, 1), (1, 2), (2, 1), (2, 3), (3, 4)],
        ),
        neighbours=make_df(
            spark,
            "rank bigint, other bigint, vote bigint",
            [(1, 2, half), (1, 5, half), (2, 5, half)],
        ),
    )
    assert rows_of(model.suggest(2)) == [
        (1, 1, "e", 1.0),
        (1, 2, "c", 0.003333333),
        (2, 1, "b", 0.505),
        (2, 2, "e", 0.5),
        (3, 1, "a", 0.01),
        (3, 2, "b", 0.005),
    ]
    downstream_plan, upstream_plan = re.split(
        r"Generate (?:inline|explode)", written_plans[-1], maxsplit=1
    )
    assert "Exchange" not in downstream_plan and "Exchange" in upstream_plan
