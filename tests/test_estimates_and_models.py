"""Tests for approximate results: estimates are checked against exact counts, and models against held-out data."""

import math
import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from dealmill.models.markdown_depth import depth_examples, fit_depth_model, is_held_out
from dealmill.models.recommender import fit_recommender
from dealmill.queries import audiences, prices
from dealmill.sources.tables import Sources
from tests.oracle import run_sql
from tests.tables import make_df, rows_of


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            audiences.approx_store_reach, audiences.EXACT_STORE_REACH_SQL, id="stores"
        ),
        pytest.param(
            audiences.approx_monthly_reach,
            audiences.EXACT_MONTHLY_REACH_SQL,
            id="months",
        ),
    ],
)
def test_approx_reach_is_within_five_percent_and_other_counts_are_exact(
    spark, request, tables, query, sql
):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:-1]: row[-1]
        for row in (
            tuple(record.values()) for record in run_sql(sql, data_dir).to_pylist()
        )
    }
    estimated = {row[:-1]: row[-1] for row in rows_of(query(spark, data_dir))}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_depth_model_outperforms_mean_baseline(spark, medium_dir, caplog):
    caplog.set_level("INFO", "dealmill")
    examples = run_sql(prices.TRUE_MARKDOWN_DEPTHS_SQL, medium_dir).to_pylist()
    training_mean = mean(
        example["depth"] for example in examples if not example["held_out"]
    )
    held_out = {
        (e["itemnbr"], e["clubnbr"]): e["depth"] for e in examples if e["held_out"]
    }

    predictions = rows_of(prices.markdown_depth_model(spark, medium_dir))
    assert len(predictions) == len(held_out)
    assert {
        (item, store): depth for item, store, depth, _ in predictions
    } == pytest.approx(held_out)
    assert all(0 <= predicted <= 1 for *_, predicted in predictions)
    model_mae = mean(abs(depth - predicted) for *_, depth, predicted in predictions)
    baseline_mae = mean(abs(depth - training_mean) for depth in held_out.values())
    assert model_mae < 0.6 * baseline_mae
    (logged_metrics,) = (
        record.args for record in caplog.records if record.name == prices.__name__
    )
    expected_metrics = {
        "examples": len(held_out),
        "model_error": model_mae,
        "baseline_error": baseline_mae,
    }
    assert logged_metrics == pytest.approx(expected_metrics)


def test_held_out_markdown_amounts_do_not_leak_into_predictions(spark, small_dir):
    def fit_and_predict(actions_df):
        examples_df = depth_examples(actions_df)
        predictions_df = fit_depth_model(
            examples_df.where(~is_held_out()), sweeps=2
        ).predict(examples_df.where(is_held_out()))
        return {
            (row.itemnbr, row.clubnbr): row.predicted_depth
            for row in predictions_df.collect()
        }

    actions_df = Sources.in_folder(spark, small_dir).retail_actions
    is_held_out_markdown = is_held_out() & (col("retailtype") == "MD")
    perturbed_df = actions_df.withColumn(
        "retailamount",
        when(is_held_out_markdown, expr("0.01")).otherwise(col("retailamount")),
    )
    original_predictions = fit_and_predict(actions_df)
    perturbed_predictions = fit_and_predict(perturbed_df)
    assert {
        key: perturbed_predictions[key] for key in original_predictions
    } == pytest.approx(original_predictions)


def _load_train_holdout_split(
    data_dir: str,
) -> tuple[dict[int, set[str]], dict[int, str]]:
    sql = "SELECT membership_nbr, max(prod_id) FROM recommendations WHERE COLUMNS(*) IS NOT NULL GROUP BY 1"
    training, held_out = {}, {}
    for member_number, product_list in (
        row.values() for row in run_sql(sql, data_dir).to_pylist()
    ):
        products = list(
            dict.fromkeys(
                token.strip(" ")
                for token in product_list.split(",")
                if token.strip(" ")
            )
        )
        if member_number % 5 == 0 and len(products) >= 5:
            held_out[member_number] = products.pop(0)
        if products:
            training[member_number] = set(products)
    return training, held_out


def test_members_get_fewer_suggestions_only_when_candidates_are_exhausted(spark):
    interactions_df = make_df(
        spark,
        "membership_nbr bigint, product_id string",
        [(1, "a"), (1, "b"), (1, "c"), (2, "b")],
    )
    assert [row[:3] for row in rows_of(fit_recommender(interactions_df).suggest())] == [
        (2, 1, "a"),
        (2, 2, "c"),
    ]
