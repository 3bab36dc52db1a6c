"""Train a generalised linear model (GLM) on one subset of a DataFrame and score another."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from recoup.functions import alias_exprs
from recoup.functions.amounts import FLOAT_TOLERANCE
from recoup.operators.joins import broadcast_if_small, null_safe_join
from recoup.runtime import materialize

log = logging.getLogger(__name__)

# Target encoding smoothing: a category's own mean gets 50% weight at this many training rows.
PRIOR_ROWS = 20
RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 50
TOLERANCE = 1e-2


@dataclass(frozen=True)
class GlmEstimator:
    """A ridge regression (``gaussian``) or logistic regression (``binomial``).

    It is fitted by iteratively reweighted least squares (IRLS), which takes a few passes over the data where
    gradient methods take dozens.

    Attributes:
        target: SQL expression for the target variable.
        numbers: SQL expressions for the numeric features; none may be null.
        labels: String columns used as categorical features. Each category is target-encoded as its smoothed
            deviation from the mean target, so cardinality is unrestricted and unseen categories encode to 0.
    """

    family: str
    target: str
    numbers: Sequence[str]
    labels: Sequence[str]

    def predict(self, examples: DataFrame, train_on: str, score: str) -> DataFrame:
        """Train on the rows matching ``train_on`` and return those matching ``score`` with a ``prediction``."""
        examples = materialize(examples.filter(f"({train_on}) OR ({score})"))
        train_df = examples.filter(train_on).selectExpr(
            "*", f"double({self.target}) AS label"
        )
        target_min, target_max, target_mean = train_df.selectExpr(
            "min(label)", "max(label)", "avg(label)"
        ).first()
        encodings = (
            None
            if target_min == target_max
            else self._label_effects(train_df, target_mean)
        )
        model = (
            None
            if encodings is None
            else self._fit(self._with_features(train_df, encodings))
        )
        if model is None:
            log.warning(
                "the training rows say nothing about %s; predicting a constant",
                self.target,
            )
            default_prediction = 0.5 if self.family == "binomial" else 0.0
            return examples.filter(score).withColumn(
                "prediction",
                lit(default_prediction if target_mean is None else target_mean),
            )
        scored_df = model.transform(
            self._with_features(examples.filter(score), encodings)
        )
        return scored_df.select(*examples.columns, "prediction")

    def _fit(self, train_df: DataFrame) -> PipelineModel | None:
        """Fit the GLM, or return None if every feature is constant.

        Constant features are dropped first because they make the normal equations singular.
        """
        vectors = train_df.select("candidates", "label").persist()
        try:
            selector = VarianceThresholdSelector(
                featuresCol="candidates",
                outputCol="features",
                varianceThreshold=FLOAT_TOLERANCE**2,
            ).fit(vectors)
            if not selector.selectedFeatures:
                return None
            glm = GeneralizedLinearRegression(
                family=self.family,
                regParam=RIDGE_PENALTY,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            )
            glm_model = glm.fit(selector.transform(vectors))
            if glm_model.summary.numIterations >= MAX_ITERATIONS:
                raise ArithmeticError(
                    f"the fit of {self.target} did not converge in {MAX_ITERATIONS} passes"
                )
            return PipelineModel([selector, glm_model])
        finally:
            vectors.unpersist()

    def _label_effects(self, train_df: DataFrame, target_mean: float) -> DataFrame:
        """Compute the target encoding (``effect``) per categorical column index (``slot``) and ``value``."""
        categories = train_df.selectExpr(
            "label", f"posexplode(array({', '.join(self.labels)})) AS (slot, value)"
        )
        effect = f"sum(label - ({target_mean!r}D)) / (count(*) + {PRIOR_ROWS})"
        return broadcast_if_small(
            materialize(
                categories.groupBy("slot", "value").agg(*alias_exprs(effect=effect))
            )
        )

    def _with_features(self, df: DataFrame, encodings: DataFrame) -> DataFrame:
        feature_exprs = [f"double({numeric_expr})" for numeric_expr in self.numbers]
        for slot, column in enumerate(self.labels):
            column_encodings = encodings.filter(f"slot = {slot}").selectExpr(
                f"value AS {column}", f"effect AS {column}_effect"
            )
            df = null_safe_join(df, column_encodings, [column], "left")
            feature_exprs.append(f"coalesce({column}_effect, 0D)")
        return df.withColumn(
            "candidates", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
        )
