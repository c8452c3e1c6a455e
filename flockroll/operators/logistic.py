"""Logistic regression that handles small or empty training sets."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

MAX_ITERATIONS = 20
REGULARIZATION = 0.01

PRIOR_WEIGHT = 0.5


def fit_logistic(
    training_data: DataFrame,
    feature_columns: Sequence[str],
    regularization: float = REGULARIZATION,
) -> PipelineModel:
    """Fit a logistic regression on ``training_data`` with a 0/1 ``label``, a ``weight`` and numeric ``feature_columns``.

    One low-weight pseudo-observation per class, with all features zero, is added as a prior. This keeps
    the fit well-defined and conservative when the training set is small or has no variation.
    """
    prior = training_data.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label",
        f"{PRIOR_WEIGHT}D AS weight",
        *(f"0D AS {name}" for name in feature_columns),
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=regularization,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
            regression,
        ]
    )
    return pipeline.fit(training_data.selectExpr(*prior.columns).unionByName(prior))


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed as a SQL expression over the feature columns."""
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    margin_sql = " + ".join(
        [
            f"{regression.intercept!r}D",
            *(f"{weight!r}D * {name}" for name, weight in weights),
        ]
    )
    return df.selectExpr("*", f"1 / (1 + exp(-({margin_sql}))) AS score")
