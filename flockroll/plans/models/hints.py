"""Jobs that fit a model, save it, and publish its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.exports import get_latest_records
from flockroll.operators.rename_model import (
    fit_rename_model,
    build_member_profiles,
    build_record_profiles,
    suggest_member_matches,
)
from flockroll.operators.status_model import (
    fit_status_model,
    evaluate_holdout_auc,
    build_household_features,
    score_households,
)
from flockroll.sources.scratch import run_concurrently, stage
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import REPORT_DATE

MODEL_FORMAT = "pipeline_model"


def household_status_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict the probability that each labelled or Unknown household is active.

    Publishes the fitted ``status_model``, its ``status_scores``, and ``status_model_quality`` with
    the holdout AUC of both the model and the baseline.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = stage(
        build_household_features(
            *warehouse.read_all("households", "members", "visits"), as_of
        )
    )
    model = fit_status_model(features)
    predictions = score_households(features, model)
    draft = warehouse.draft()
    written, _ = run_concurrently(
        spark,
        lambda: draft.write(
            {
                "status_scores": predictions,
                "status_model_quality": evaluate_holdout_auc(predictions),
            }
        ),
        lambda: model.save(draft.reserve("status_model", MODEL_FORMAT)),
    )
    draft.commit()
    return written["status_scores"].drop("baseline")


def renamed_person_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    look_alikes_per_key: int = 1,
) -> DataFrame:
    """Suggest the most likely existing member for each unmatched record in the latest pull.

    Publishes the fitted ``rename_model`` and its ``rename_suggestions``. Training uses ``look_alikes_per_key``
    other members as negative examples for each blocking key: address, birthday and gender.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports, members, households = warehouse.read_all(
        "roster_exports", "members", "households"
    )
    record_profiles, member_profiles = run_concurrently(
        spark,
        lambda: stage(
            build_record_profiles(get_latest_records(exports), members, households)
        ),
        lambda: stage(build_member_profiles(members)),
    )
    model = fit_rename_model(record_profiles, member_profiles, look_alikes_per_key)
    draft = warehouse.draft()
    suggestions, _ = run_concurrently(
        spark,
        lambda: draft.replace(
            "rename_suggestions",
            suggest_member_matches(record_profiles, member_profiles, model),
        ),
        lambda: model.save(draft.reserve("rename_model", MODEL_FORMAT)),
    )
    draft.commit()
    return suggestions
