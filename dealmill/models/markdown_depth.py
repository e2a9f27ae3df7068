"""Predict the clearance markdown depth of an item in a store.

Depth is the discount from the highest base price to the lowest markdown price, as a fraction of that base
price. It is modelled as the global mean plus additive effects for the markdown step count, item and store.
Effects are mean residuals, shrunk towards zero for small groups, so fitting needs only grouped aggregations
and the three effect tables are never collected to the driver.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from dealmill.operators.prices import (
    BASE_PRICE,
    MARKDOWN,
    PRICE_KEY,
    amount_for_type,
    is_action_type,
)
from dealmill.sources.workspace import materialize

# Shrinkage per factor, in fitting order. Each value is a pseudo-count of zero residuals added to every group.
SHRINKAGE = {"steps": 1.0, "itemnbr": 0.5, "clubnbr": 1.0}
# Fallback prediction when the training set is empty.
PRIOR_DEPTH = 0.5


class DepthModel(NamedTuple):
    mean: float
    effects: dict[str, DataFrame]

    def _with_estimate(self, examples: DataFrame) -> DataFrame:
        df = examples.withColumn("estimate", lit(self.mean))
        for factor, effects in self.effects.items():
            estimate = col("estimate") + coalesce("effect", lit(0.0))
            df = df.join(effects, factor, "left").select(
                *examples.columns, estimate.alias("estimate")
            )
        return df

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_depth``, clipped to [0, 1]. Unseen items and stores have an effect of zero."""
        clipped = least(greatest("estimate", lit(0.0)), lit(1.0))
        return self._with_estimate(examples).select(
            *examples.columns, clipped.alias("predicted_depth")
        )


def depth_examples(actions: DataFrame) -> DataFrame:
    """Compute ``depth`` and the number of markdown ``steps`` for each marked-down item and store.

    Steps are counted from dates only, so they do not leak the markdown amounts.
    """

    def positive_amount(action_type: str) -> Column:
        return when(col("retailamount") > 0, amount_for_type(action_type))

    step_prices = (
        actions.where(col("retailtype").isin(BASE_PRICE, MARKDOWN))
        .dropna(subset=PRICE_KEY)
        .groupBy(
            *PRICE_KEY,
            when(is_action_type(MARKDOWN), col("effectivedate")).alias("step")
        )
        .agg(
            F.max(positive_amount(BASE_PRICE)).alias("base"),
            F.min(positive_amount(MARKDOWN)).alias("markdown"),
        )
    )
    price_ranges = step_prices.groupBy(*PRICE_KEY).agg(
        count("step").alias("steps"),
        F.max("base").alias("base"),
        F.min("markdown").alias("markdown"),
    )
    depth = 1 - col("markdown").cast("double") / col("base").cast("double")
    return price_ranges.where(col("base") > col("markdown")).select(
        *PRICE_KEY, "steps", depth.alias("depth")
    )


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether an example is in the holdout set. Most items and stores appear in both splits."""
    return (
        pmod(col("itemnbr") % num_folds + col("clubnbr") % num_folds, lit(num_folds))
        == 0
    )


def fit_depth_model(train_df: DataFrame, sweeps: int = 1) -> DepthModel:
    """Run ``sweeps`` backfitting iterations, fitting each factor in turn to the residuals of the others."""
    mean = train_df.agg(coalesce(avg("depth"), lit(PRIOR_DEPTH))).first()[0]
    effects: dict[str, DataFrame] = {}
    for factor, shrinkage in [*SHRINKAGE.items()] * sweeps:
        effects.pop(factor, None)
        effect = F.sum(col("depth") - col("estimate")) / (count("*") + shrinkage)
        estimates = DepthModel(mean, effects)._with_estimate(train_df)
        effects[factor] = materialize(
            estimates.groupBy(factor).agg(effect.alias("effect")), "depth-effects"
        )
    return DepthModel(mean, effects)


def depth_errors(model: DepthModel, predictions: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and of a baseline that predicts the training mean."""
    return (
        predictions.agg(
            count("*").alias("examples"),
            avg(F.abs(col("depth") - col("predicted_depth"))).alias("model_error"),
            avg(F.abs(col("depth") - model.mean)).alias("baseline_error"),
        )
        .first()
        .asDict()
    )
