"""Tests for counting the entries of array columns."""

from dealmill.operators import skew
from dealmill.plans.flat_tables import _count_distinct_entries
from tests.tables import make_df, rows_of


def test_counts_unsorted_entries_without_map_side_aggregation(
    spark, monkeypatch, written_plans, capsys
):
    monkeypatch.setattr(skew, "ROWS_IN_MEMORY", 2)
    rows = [
        ("1", [7, None, 3, 7, None, 7]),
        ("1", [3]),
        ("2", [None]),
        ("3", []),
        ("4", None),
    ]
    records_df = make_df(
        spark,
        "savingsType string, savingsId string, clubs array<int>",
        [("TIO", *row) for row in rows],
    )
    counts_df = _count_distinct_entries(records_df, "clubs", "entry AS clubNumber")
    counts_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan + "".join(
        written_plans
    )
    assert rows_of(counts_df.drop("savingsType")) == [
        ("1", None, 2),
        ("1", 3, 2),
        ("1", 7, 3),
        ("2", None, 1),
    ]
