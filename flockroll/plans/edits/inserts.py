"""Jobs that insert rows by appending to a table without rewriting its existing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, lit

from flockroll.operators import additions
from flockroll.operators.inboxes import audit_new_row_visibility
from flockroll.operators.outreach import derive_follow_up_tasks
from flockroll.plans.request_batch import FORM_LOG, RequestBatch, get_pending_requests
from flockroll.schemas import NOTE_TABLES
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import ADDRESS_FIELDS, CONTACT_FIELDS


def add_friends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the requested Friends, either in a household or at their own address. Returns each request's outcome."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_all("app_users", "households", "gazetteer")
    batch = RequestBatch(
        warehouse,
        additions.validate_new_friends(
            get_pending_requests(warehouse, "add_friend"), *tables
        ),
    )
    batch.publish(append={"members": additions.build_friend_rows(batch.judged)})
    friend_columns = (
        "household_id",
        "full_name",
        "original_full_name",
        *CONTACT_FIELDS,
        "latitude",
        "longitude",
    )
    return batch.judged.select("request_id", "outcome", *friend_columns)


def promote(warehouse: Warehouse, predicate: str = "true") -> RequestBatch:
    """Publish the pending promotions that match the SQL ``predicate`` as one version."""
    users, members, households = warehouse.read_all(
        "app_users", "members", "households"
    )
    requests = get_pending_requests(warehouse, "promote_friend").filter(predicate)
    batch = RequestBatch(
        warehouse, additions.validate_promotions(requests, users, members, households)
    )
    batch.publish(
        replace={"members": additions.attach_promoted_friends(members, batch.judged)},
        append={"households": additions.build_friend_household_rows(batch.judged)},
    )
    return batch


def promote_friends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the requested households for Friends who have none. Returns each request's outcome."""
    validated = promote(Warehouse(spark, data_dir, output_dir)).judged
    return validated.select(
        "request_id",
        "target_id",
        "outcome",
        "household_name",
        *ADDRESS_FIELDS,
        "activity_status"
    )


def log_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested visits. Returns one row per new visit and attendee."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    users, households, members = warehouse.read_all(
        "app_users", "households", "members"
    )
    requests = get_pending_requests(warehouse, "add_record", "visits")
    batch = RequestBatch(
        warehouse, additions.validate_new_visits(requests, users, households, members)
    )
    return batch.publish(
        append={"visits": additions.build_visit_rows(batch.judged, members)}
    )["visits"].select(
        "request_id",
        "unit_id",
        "household_id",
        "visit_date",
        "visit_type",
        "visit_title",
        "summary",
        "recorded_by",
        "created_at",
        explode_outer("attendee_ids").alias("attendee_id"),
    )


def add_tasks_and_callings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the requested tasks and calling catalog entries. Returns each request's outcome."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_all("app_users", "households", "members")
    requests = get_pending_requests(warehouse, "add_record", "tasks", "callings")
    batch = RequestBatch(
        warehouse, additions.validate_new_tasks_and_callings(requests, *tables)
    )
    batch.publish(
        append={
            "tasks": additions.build_task_rows(batch.judged),
            "callings": additions.build_calling_rows(batch.judged),
        }
    )
    value_columns = (
        "title",
        "priority",
        "household_id",
        "status",
        "due_date",
        "organization",
    )
    return batch.judged.select("request_id", "target_table", "outcome", *value_columns)


def visit_task_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest visit and task forms and create follow-up tasks. Returns each new row with its visibility.

    Unlike the short requests handled by ``log_visits``, a form with an unknown person or privacy level is rejected.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = users, _, members = warehouse.read_all(
        "app_users", "households", "members"
    )

    def get_pending_forms(request_type: str, table: str) -> DataFrame:
        return get_pending_requests(
            warehouse, request_type, source=FORM_LOG
        ).withColumn("target_table", lit(table))

    visit_forms = additions.validate_new_visits(
        get_pending_forms("record_visit", "visits"), *tables, strict=True
    )
    task_forms = additions.validate_new_tasks_and_callings(
        get_pending_forms("assign_task", "tasks"), *tables, strict=True
    )
    batch = RequestBatch(
        warehouse, visit_forms.unionByName(task_forms, allowMissingColumns=True)
    )

    visits = additions.build_visit_rows(
        batch.judged.filter("target_table = 'visits'"), members
    )
    tasks = additions.build_task_rows(batch.judged)
    audit_metadata = visits.selectExpr(
        "id AS visit_id",
        "request_id",
        "created_at",
        "updated_at",
        "recorded_by AS created_by",
        "recorded_by_name AS created_by_name",
    )
    follow_ups = (
        derive_follow_up_tasks(visits, tasks)
        .drop(*audit_metadata.columns[1:])
        .join(audit_metadata, "visit_id")
    )
    written = batch.publish(
        append={"visits": visits, "tasks": tasks.unionByName(follow_ups)}
    )
    return audit_new_row_visibility(users, written["visits"], written["tasks"])


def confidential_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append bishop and leadership notes on members to their respective tables. Returns each request's outcome."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    users, members = warehouse.read_all("app_users", "members")
    batch = RequestBatch(
        warehouse,
        additions.validate_notes(
            get_pending_requests(warehouse, "add_note"), users, members
        ),
    )
    batch.publish(
        append={
            table: additions.build_note_rows(batch.judged, table)
            for table in NOTE_TABLES
        }
    )
    return batch.judged.selectExpr(
        "request_id", "target_table", "target_id AS member_id", "outcome"
    )


def follow_up_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a task for each visit that needs follow-up and does not have one yet. Returns the new tasks."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    follow_ups = derive_follow_up_tasks(*warehouse.read_all("visits", "tasks"))
    return warehouse.publish(append={"tasks": follow_ups})["tasks"].select(
        "visit_id",
        "id",
        "unit_id",
        "task_title",
        "source",
        "status",
        "description",
        "household_id",
        "member_id",
        "assigned_to",
        "permission_level",
    )
