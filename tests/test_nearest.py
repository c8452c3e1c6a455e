"""Compare nearest pins and ministering proposals with a brute-force ranking. All locations are synthetic."""

from collections import Counter
from datetime import date
from math import asin, cos, floor, radians, sin, sqrt
from operator import itemgetter
from random import Random

import pytest

from flockroll.operators.sizes import MAX_GROUP_ROWS_SETTING
from flockroll.plans.maps.household_map import nearest_pins
from flockroll.plans.reports.outreach import ministering_proposals
from flockroll.plans.sql import load_sql
from flockroll.vocabulary import NO_OUTREACH_STATUSES, TERMINAL_STATUSES
from tests.builders import load_rows, collect_rows
from tests.comparing import assert_matches_sql, assert_same_rows

ADULT = {
    "lcr_status": "active",
    "birth_date": date(2008, 7, 1),
    "full_name": "Test, Pat",
}


def generate_nearby_points(
    rng: Random, count: int, latitude: float, longitude: float, stddev_deg: float
) -> list[tuple[float, float]]:
    offsets = (
        (rng.gauss(0, stddev_deg), rng.gauss(0, stddev_deg)) for _ in range(count)
    )
    return [
        (min(latitude + dlat, 90.0), (longitude + dlon + 180) % 360 - 180)
        for dlat, dlon in offsets
    ]


def make_households(rng: Random, points: list[tuple[float, float]]) -> list[dict]:
    names = (f"{rng.getrandbits(40):x}" for _ in points)
    return [
        {"id": name, "household_name": name, "latitude": lat, "longitude": lon}
        for name, (lat, lon) in zip(names, points)
    ]


def test_nearest_pins_handles_poles_antimeridian_dense_clusters_and_outliers(
    spark, tables, hot_groups
):
    rng = Random(1)
    points = (
        generate_nearby_points(rng, 400, 40, -100, 0.02)
        + generate_nearby_points(rng, 100, -16, 180, 0.01)
        + generate_nearby_points(rng, 60, 5, 5, 1e-8)
    )
    points += [
        (latitude, rng.uniform(-180, 180))
        for latitude in [90.0, -90.0, 89.9999, -89.99] * 12
    ]
    points += (
        [(40.0, -100.0)] * 200
        + [(7.0, 180.0), (7.0, -180.0)] * 4
        + generate_nearby_points(rng, 25, 1, 60, 25)
    )
    data_dir = tables(households=make_households(rng, points))
    assert assert_matches_sql(
        nearest_pins(spark, data_dir), load_sql("nearest_pins"), data_dir
    ) == 5 * len(points)


@pytest.mark.parametrize(
    "places", [[], [(10.0, 20.0), (-10.0, -160.0), (10.0, 20.0), (0.0, 0.0)]]
)
def test_nearest_pins_with_fewer_pins_than_requested_neighbours(spark, tables, places):
    data_dir = tables(households=make_households(Random(1), places))
    assert_matches_sql(
        nearest_pins(spark, data_dir), load_sql("nearest_pins"), data_dir
    )


def metres_between(origin: dict, destination: dict) -> float:
    (lat1, lon1), (lat2, lon2) = points = [
        (row["latitude"], row["longitude"]) for row in (origin, destination)
    ]
    if not all(
        lat and lon and abs(lat) <= 90 and abs(lon) <= 180 for lat, lon in points
    ):
        return float("inf")
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    half_chord = sqrt(
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return 2 * 6_371_000 * asin(min(half_chord, 1))


def reference_proposals(data_dir: str) -> list[dict]:
    households, members = (
        {row["id"]: row for row in load_rows(data_dir, name)}
        for name in ("households", "members")
    )
    get_assignment_key = itemgetter(
        "minister_member_id", "household_id", "assignment_type"
    )
    assignments = set(
        map(get_assignment_key, load_rows(data_dir, "ministering_assignments"))
    )
    current_member_ids = {
        key
        for key, row in members.items()
        if row["lcr_status"] not in (None, *TERMINAL_STATUSES)
    }
    occupied_household_ids = {
        members[key]["household_id"]
        for key in current_member_ids
        if not members[key]["is_non_member"]
    } & households.keys()
    eligible_household_ids = {
        key
        for key in occupied_household_ids
        if households[key]["activity_status"] not in NO_OUTREACH_STATUSES
    }
    open_slots = {
        (key, kind)
        for key in eligible_household_ids
        for kind in ("brothers", "sisters")
    }
    open_slots -= {
        (household_id, kind)
        for minister_id, household_id, kind in assignments
        if minister_id in current_member_ids
    }
    minister_loads = Counter(
        minister_id
        for minister_id, household_id in {assignment[:2] for assignment in assignments}
        if household_id is not None
    )
    candidates = []
    for key, row in members.items():
        own_household, kind = households.get(row["household_id"]), {
            "M": "brothers",
            "F": "sisters",
        }.get(row["gender"])
        is_active = row["lcr_status"] in (
            "active",
            "active_ready_to_serve",
            "active_serving",
        )
        is_adult = (row["birth_date"] or date.max) <= date(2008, 7, 1)
        if (
            is_active
            and is_adult
            and not row["is_non_member"]
            and own_household
            and own_household["unit_id"] == row["unit_id"]
        ):
            for household_id in (
                household_id
                for household_id, slot_kind in open_slots
                if slot_kind == kind and household_id != own_household["id"]
            ):
                if (
                    households[household_id]["unit_id"] == row["unit_id"]
                    and (
                        distance_m := metres_between(
                            own_household, households[household_id]
                        )
                    )
                    <= 25_000
                ):
                    candidates.append(
                        (
                            floor(distance_m * 1000 + 0.5),
                            household_id,
                            key,
                            kind,
                            distance_m,
                        )
                    )
    matches = {}
    for _, household_id, minister_id, kind, distance_m in sorted(candidates):
        if (household_id, kind) not in matches and minister_loads[minister_id] < 5:
            matches[household_id, kind], minister_loads[minister_id] = (
                minister_id,
                distance_m,
            ), minister_loads[minister_id] + 1
    columns = "household_id", "assignment_type", "minister_member_id", "distance_m"
    return [
        dict(zip(columns, (*slot, *matches.get(slot, (None, None)))))
        for slot in open_slots
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_proposals_match_greedy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        collect_rows(ministering_proposals(spark, data_dir)),
        reference_proposals(data_dir),
    )


def test_oversized_unit_is_matched_in_multiple_rounds(
    spark, tables, settings, monkeypatch, caplog
):
    monkeypatch.setattr("flockroll.operators.stable_matching.HELPERS_PER_TILE", 12)
    settings({MAX_GROUP_ROWS_SETTING: "1000"})
    rng = Random(2)
    points = (
        generate_nearby_points(rng, 260, -16, 180, 0.03)
        + [(-16.0, 179.99)] * 70
        + generate_nearby_points(rng, 20, -16.2, 180, 0.01)
    )
    households = make_households(rng, [*points, (30.0, 30.0)])
    genders = [*"MMMF", *[None] * 10]
    members = [
        ADULT
        | {
            "id": f"{rng.getrandbits(40):x}",
            "household_id": household["id"],
            "gender": rng.choice(genders),
        }
        for household in households + households[250:290]
    ]
    data_dir = tables(households=households, members=members)
    with caplog.at_level("INFO", "flockroll.operators.stable_matching"):
        proposals = collect_rows(ministering_proposals(spark, data_dir))
    assert_same_rows(proposals, reference_proposals(data_dir))
    assert (
        max(
            Counter(
                row["minister_member_id"]
                for row in proposals
                if row["minister_member_id"]
            ).values()
        )
        == 5
    )
    round_logs = [message for message in caplog.messages if "blocking" in message]
    assert len(round_logs) > 2 and round_logs[-1].startswith("0 households")
