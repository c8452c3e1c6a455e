"""Jobs that geocode addresses with fuzzy matching, tolerating a misspelled, missing or reordered token."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, when

from flockroll.operators import edits
from flockroll.operators.geocoding import (
    MIN_SIMILARITY,
    extract_addresses,
    fill_coordinates,
    locate,
    match_addresses,
    geocode_addresses,
)
from flockroll.operators.late_writes import is_current
from flockroll.operators.requests import (
    accept_last_per_key,
    apply_validation_rules,
    with_target,
)
from flockroll.operators.tables import update_rows
from flockroll.plans.request_batch import RequestBatch, get_pending_edits
from flockroll.sources.scratch import stage
from flockroll.sources.warehouse import Changes, Warehouse
from flockroll.vocabulary import ADDRESS_FIELDS


def address_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find the most similar gazetteer entry for each household and Friend address without an exact match.

    Addresses are compared as token sets. Missing coordinates are filled from ``matched`` entries and published.
    If the top entries differ in location, the address is ``ambiguous`` and is written to ``ambiguous_addresses``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    households, members, gazetteer = warehouse.read_all(
        "households", "members", "gazetteer"
    )
    addresses = extract_addresses(households, members)
    draft = warehouse.draft()
    unmatched = (
        locate(addresses, gazetteer)
        .filter("entry_id IS NULL")
        .select(*addresses.columns)
    )
    matches = draft.replace(
        "address_matches", match_addresses(unmatched, gazetteer, min_similarity)
    )
    updates = matches.filter("outcome = 'matched' AND is_unlocated")
    changes = {
        name: warehouse.part(name, updates.filter(col("entity") == entity)).changed(
            fill_coordinates, updates, entity
        )
        for name, entity in (("households", "household"), ("members", "friend"))
    }
    draft.write(
        changes | {"ambiguous_addresses": matches.filter("outcome = 'ambiguous'")}
    )
    draft.commit()
    return matches.drop("is_unlocated", *ADDRESS_FIELDS)


def geocode_edited_households(
    warehouse: Warehouse, batch: RequestBatch, min_similarity: float = MIN_SIMILARITY
) -> tuple[Changes, DataFrame]:
    """Apply a batch of field edits to households and re-geocode those whose address was edited.

    Returns the changes to publish, including ``unpinned_households``, and the geocoding results, with the match
    type in ``located``.
    """
    applied = batch.judged.filter("outcome = 'applied' AND target_table = 'households'")
    address_edits = applied.filter(col("field_name").isin(*ADDRESS_FIELDS))
    is_latest = forall(
        lit(list(ADDRESS_FIELDS)), lambda field: is_current(address_edits, field)
    )
    edited_at = F.max(when(is_latest, col("requested_at"))).alias("edited_at")
    edit_times = address_edits.groupBy(col("target_id").alias("id")).agg(edited_at)
    edited = warehouse.part("households", batch.accepted).changed(
        edits.apply_field_edits, batch.judged, "households"
    )
    updated_at = coalesce("edited_at", "updated_at").alias("updated_at")
    addresses = edited.rows.join(edit_times, "id").select(
        "id", "unit_id", *ADDRESS_FIELDS, updated_at
    )
    geocoded = stage(
        geocode_addresses(addresses, warehouse.read("gazetteer"), min_similarity)
    )
    still_unpinned = warehouse.read("unpinned_households").join(
        geocoded, "id", "left_anti"
    )
    changes = {
        "households": edited.changed(
            update_rows, geocoded.select("id", "updated_at", "latitude", "longitude")
        ),
        "unpinned_households": still_unpinned.unionByName(
            geocoded.filter("located = 'none'").select(*addresses.columns)
        ),
    }
    return changes, geocoded


def household_address_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Apply household address edits, update the affected pins, and return all households.

    ``located`` shows whether a new address had an exact or similar match. If it has no match, the stale pin is
    removed and the household is listed in ``unpinned_households`` until a later edit is geocoded successfully.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    requests = get_pending_edits(warehouse, "edit_field", "households").filter(
        col("field_name").isin(*ADDRESS_FIELDS)
    )
    requests_with_target = with_target(requests, warehouse.read("households"))
    validated = apply_validation_rules(
        requests_with_target, no_target="has_target", superseded=is_current(requests)
    )
    batch = RequestBatch(
        warehouse, accept_last_per_key(validated, ["target_id", "field_name"])
    )
    changes, geocoded = geocode_edited_households(warehouse, batch, min_similarity)
    batch.publish(changes)
    households = warehouse.read("households").join(
        geocoded.select("id", "located", "entry_id"), "id", "left"
    )
    location_columns = (
        "coalesce(located, 'unedited') AS located",
        "entry_id",
        "latitude",
        "longitude",
    )
    return households.selectExpr(
        "id", "unit_id", *ADDRESS_FIELDS, "updated_at", *location_columns
    )
