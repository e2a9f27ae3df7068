"""Tests for co-recommended products: shuffled data and edge cases in recommendation lists."""

import re

from dealmill.operators.overlap import shared_members
from dealmill.operators.recommendations import find_co_recommended_products
from tests.tables import make_df, rows_of


def test_pairs_are_counted_without_string_ids(spark, capsys):
    find_co_recommended_products(
        make_df(spark, "recommendations", [(1, "x,y"), (2, "x,y")])
    ).explain("formatted")
    read_schemas = re.findall(r"ReadSchema: (struct<member.*)", capsys.readouterr().out)
    assert read_schemas and not any("string" in schema for schema in read_schemas)


def test_only_skewed_member_rows_are_joined_to_subject_sizes(spark, written_plans):
    memberships_df = make_df(
        spark, "subject bigint, member bigint", [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2)]
    )
    assert rows_of(shared_members(memberships_df, minimum=2, tile=2)) == [(1, 2, 2)]
    join_keys_per_plan = (
        re.findall(r"Join \[(subject|member)#\d+L\]", plan) for plan in written_plans
    )
    # Query plans are printed in reverse execution order.
    assert next(keys for keys in join_keys_per_plan if keys) == ["subject", "member"]


def test_breaks_ties_by_code_point_and_ignores_nulls_blanks_and_duplicates(
    spark, as_if_large
):
    # Synthetic lists with duplicates, blanks, nulls and extra whitespace.
    rows = [
        (1, "é, p9,p10,,Z,p9"),
        (2, "Z,p10"),
        (2, "p9 ,é"),
        (3, "é,p9,rare"),
        (3, "é,p9,rare"),
    ]
    rows += [(None, "rare,Z,é"), (4, None), (5, ""), (6, " , ")]
    assert rows_of(
        find_co_recommended_products(make_df(spark, "recommendations", rows), n=2)
    ) == [
        ("Z", 1, "p10", 2),
        ("Z", 2, "p9", 2),
        ("p10", 1, "Z", 2),
        ("p10", 2, "p9", 2),
        ("p9", 1, "é", 3),
        ("p9", 2, "Z", 2),
        ("é", 1, "p9", 3),
        ("é", 2, "Z", 2),
    ]
