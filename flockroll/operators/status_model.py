"""A model that predicts which households are active, trained on those that clerks have already labelled.

Statuses are never used as features: the model sees only member roster fields and household visits.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, floor, lit, log1p

from flockroll.functions.dates import days_since
from flockroll.operators.logistic import fit_logistic, with_score
from flockroll.operators.outreach import aggregate_household_visits

# Activity indicators as SQL predicates on a member. Each yields the share of household members who satisfy it.
ACTIVITY_INDICATORS = {
    "calling": "callings != ''",
    "recommend": "temple_recommend_status = 'Active'",
    "lapsed_recommend": "temple_recommend_status NOT IN ('', 'Active')",
    "endowed": "endowment_date IS NOT NULL",
    "sealed": "is_sealed_to_current_spouse",
    "married": "marital_status = 'Married'",
    "mission": "is_returned_missionary",
    "priesthood": "priesthood != ''",
    "male": "gender = 'M'",
    "seminary": "is_attending_seminary",
    "seminary_age": "potential_seminary_student",
    "email": "individual_email != ''",
    "phone": "individual_phone != ''",
    "ministered": "ministering_brothers != '' OR ministering_sisters != ''",
    "adult": "age_days >= 18 * 365.25",
}
FEATURES = [
    *(
        f"{prefix}_{name}"
        for name in ACTIVITY_INDICATORS
        for prefix in ("share", "any")
    ),
    "size",
    "visits",
    "visit_freshness",
]

# Scores are ranked within this many buckets, so only the bucket totals pass through a single task.
NUM_SCORE_BUCKETS = 100_000


def build_household_features(
    households: DataFrame, members: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Build the ``label``, ``split`` and features for each labelled or Unknown household.

    A quarter of the labelled households are held out for testing, based on the last digit of the id.
    """
    labelled = households.filter(
        "activity_status IN ('Active', 'Less Active', 'Not Active', 'Unknown')"
    ).selectExpr(
        "id",
        "unit_id",
        """CASE
            WHEN activity_status = 'Unknown' THEN 'predict'
            WHEN right(id, 1) IN ('0', '1', '2', '3') THEN 'test'
            ELSE 'train'
        END AS split""",
        "int(nullif(activity_status, 'Unknown') = 'Active') AS label",
    )
    share_cols = [f"share_{name}" for name in ACTIVITY_INDICATORS]
    member_features = (
        members.withColumn("age_days", days_since("birth_date", as_of))
        .groupBy(col("household_id").alias("id"))
        .agg(
            log1p(count("*")).alias("size"),
            *(
                expr(f"count_if({condition}) / count(*) AS share_{name}")
                for name, condition in ACTIVITY_INDICATORS.items()
            ),
        )
    )
    visit_features = aggregate_household_visits(
        visits.filter(col("visit_date") <= as_of)
    ).select(
        "id",
        log1p("visit_count").alias("visits"),
        exp(days_since("last_visit_date", as_of) / -365).alias("visit_freshness"),
    )
    return (
        labelled.join(member_features, "id", "left")
        .join(visit_features, "id", "left")
        .fillna(0.0, [*share_cols, "size", "visits", "visit_freshness"])
        .selectExpr(
            "*",
            *(
                f"double(share_{name} > 0) AS any_{name}"
                for name in ACTIVITY_INDICATORS
            ),
        )
    )


def fit_status_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split only."""
    return fit_logistic(
        features.filter("split = 'train'").withColumn("weight", lit(1.0)), FEATURES
    )


def score_households(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each household's probability of being Active and a ``baseline``, its share of members with a calling."""
    return with_score(features, model).selectExpr(
        "id", "unit_id", "split", "label", "score", "share_calling AS baseline"
    )


def evaluate_holdout_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test split for the model and the baseline; null unless both classes are present."""
    counts = (
        scored.filter("split = 'test'")
        .selectExpr(
            "label",
            "stack(2, 'model', score, 'baseline', baseline) AS (ranking, value)",
        )
        .groupBy(
            "ranking", floor(col("value") * NUM_SCORE_BUCKETS).alias("range"), "value"
        )
        .agg(
            expr("count_if(label = 1) AS active"),
            expr("count_if(label = 0) AS inactive"),
        )
    )
    lower_bucket_total = F.sum("total").over(
        Window.partitionBy("ranking").orderBy("range")
    ) - col("total")
    bucket_totals = counts.groupBy("ranking", "range").agg(
        F.sum("inactive").alias("total")
    )
    cumulative_inactive = F.sum("inactive").over(
        Window.partitionBy("ranking", "range").orderBy("value")
    )
    return (
        counts.join(
            bucket_totals.select("ranking", "range", lower_bucket_total.alias("lower")),
            ["ranking", "range"],
        )
        .withColumn(
            "outranked", col("lower") + cumulative_inactive - col("inactive") / 2
        )
        .groupBy("ranking")
        .agg(
            F.sum("active").alias("active_rows"),
            F.sum("inactive").alias("inactive_rows"),
            expr(
                "try_divide(sum(active * outranked), double(sum(active)) * sum(inactive)) AS roc_auc"
            ),
        )
    )
