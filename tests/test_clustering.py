"""Test map clustering against a sequential reference implementation, with and without partitioning units into tiles."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean
from unittest.mock import Mock

import pytest

from flockroll.operators import clustering
from flockroll.operators.clustering import build_cluster_tree
from flockroll.operators.pins import build_all_pins
from flockroll.operators.sizes import MAX_GROUP_ROWS_SETTING
from flockroll.plans.maps.household_map import (
    geocode_addresses,
    map_cluster_tree,
    map_radius_clusters,
)
from flockroll.plans.sql import load_sql
from flockroll.sources.warehouse import read_table, read_tables
from tests.builders import collect_by_key, collect_rows
from tests.comparing import assert_same_rows, run_sql


def load_drawable_pins(data_dir: str) -> list[dict]:
    pins = [
        pin
        for pin in run_sql(load_sql("household_map"), data_dir).to_pylist()
        if pin["drawable"]
    ]
    return sorted(pins, key=lambda pin: (pin["is_friend"], pin["name"], pin["pin_id"]))


def position(pin: dict, zoom: int) -> tuple[float, float]:
    phi = math.radians(max(-85.0511287798, min(85.0511287798, pin["latitude"])))
    size = 256 * 2**zoom
    return size * (pin["longitude"] + 180) / 360, size * (
        0.5 - math.asinh(math.tan(phi)) / (2 * math.pi)
    )


def assign_anchors_sequentially(pins: list[dict], zoom: int) -> dict[str, str]:
    anchors_by_unit = defaultdict(list)
    anchor_by_pin = {}
    for pin in pins:
        point, anchors = position(pin, zoom), anchors_by_unit[pin["unit_id"]]
        candidates = [
            (math.dist(point, anchor_point), index, pin_id)
            for index, (anchor_point, pin_id) in enumerate(anchors)
        ]
        distance, _, nearest_id = min(candidates, default=(math.inf, 0, ""))
        anchor_by_pin[pin["pin_id"]] = nearest_id if distance <= 40 else pin["pin_id"]
        if distance > 40:
            anchors.append((point, pin["pin_id"]))
    return anchor_by_pin


def expected_clusters(data_dir: str) -> list[dict]:
    pins = load_drawable_pins(data_dir)
    anchor_by_pin = assign_anchors_sequentially(pins, 14)
    sizes = Counter(anchor_by_pin.values())
    return [
        {
            "pin_id": pin["pin_id"],
            "unit_id": pin["unit_id"],
            "anchor_id": anchor,
            "cluster_size": sizes[anchor],
        }
        for pin, anchor in zip(pins, anchor_by_pin.values())
    ]


def expected_tree(data_dir: str, max_zoom: int) -> list[dict]:
    anchor_pins = load_drawable_pins(data_dir)
    pins_by_anchor = {pin["pin_id"]: [pin] for pin in anchor_pins}
    rows = []
    level_rows = []
    for zoom in range(max_zoom, -1, -1):
        anchor_by_pin, merged = assign_anchors_sequentially(
            anchor_pins, zoom
        ), defaultdict(list)
        for child in level_rows:
            child["parent_id"] = f"{zoom}/{anchor_by_pin[child['anchor_id']]}"
        for child_anchor, anchor in anchor_by_pin.items():
            merged[anchor] += pins_by_anchor[child_anchor]
        pins_by_anchor, anchor_pins, level_rows = (
            merged,
            [pin for pin in anchor_pins if pin["pin_id"] in merged],
            [],
        )
        for anchor, pins in pins_by_anchor.items():
            lats, lons = (
                [pin[axis] for pin in pins] for axis in ("latitude", "longitude")
            )
            keys = {
                "unit_id": pins[0]["unit_id"],
                "zoom": zoom,
                "cluster_id": f"{zoom}/{anchor}",
                "anchor_id": anchor,
            }
            centroid = {
                "parent_id": None,
                "pin_count": len(pins),
                "latitude": fmean(lats),
                "longitude": fmean(lons),
            }
            bounds = {
                "south": min(lats),
                "north": max(lats),
                "west": min(lons),
                "east": max(lons),
            }
            level_rows.append(keys | centroid | bounds)
        rows += level_rows
    return rows


def make_households(points: list[tuple[float, float]]) -> list[dict]:
    return [
        {
            "id": str(index),
            "household_name": f"{index:05d}",
            "latitude": latitude,
            "longitude": longitude,
        }
        for index, (latitude, longitude) in enumerate(points)
    ]


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_untiled_clustering_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        collect_rows(map_radius_clusters(spark, data_dir)), expected_clusters(data_dir)
    )
    assert_same_rows(
        collect_rows(map_cluster_tree(spark, data_dir)), expected_tree(data_dir, 19)
    )


def test_tiled_clustering_handles_hotspots_and_long_pin_chains(
    spark, tables, hot_groups
):
    rng = Random(4)
    chain_points = [(40.0, 10 + 0.002 * step) for step in range(300)]
    hotspot_points = [
        (40.1 + rng.gauss(0, 0.003), 10.2 + rng.gauss(0, 0.003)) for _ in range(1200)
    ] + [(40.1, 10.2)] * 100
    uniform_points = [
        (40 + rng.uniform(0, 0.03), 10 + rng.uniform(0, 0.5)) for _ in range(1200)
    ]
    data_dir = tables(
        households=make_households(chain_points + hotspot_points + uniform_points)
    )
    assert_same_rows(
        collect_rows(map_radius_clusters(spark, data_dir)), expected_clusters(data_dir)
    )


def test_long_chain_needs_one_tiling_pass_when_unresolved_pins_fit_one_task(
    spark, tables, settings, monkeypatch
):
    settings({MAX_GROUP_ROWS_SETTING: "1490"})
    monkeypatch.setattr("flockroll.operators.sizes.MIN_BYTES_PER_ROW", 0)
    monkeypatch.setattr(
        clustering, "_tiles", tiles_spy := Mock(wraps=clustering._tiles)
    )
    data_dir = tables(
        households=make_households([(40.0, 10 + 0.002 * step) for step in range(1500)])
    )
    assert_same_rows(
        collect_rows(map_radius_clusters(spark, data_dir)), expected_clusters(data_dir)
    )
    assert tiles_spy.call_count == 1


@pytest.mark.parametrize("spread", [4, 80])
def test_cluster_tree_with_tiled_initial_levels_matches_reference(
    spark, tables, hot_groups, spread
):
    rng = Random(6)
    households = make_households(
        [(rng.uniform(-spread, spread), rng.uniform(1, 2 * spread)) for _ in range(60)]
    )
    data_dir = tables(
        households=[*households, households[0] | {"id": "alone", "unit_id": 2}]
    )
    max_zoom = 4 if spread < 10 else 1
    tree = build_cluster_tree(
        build_all_pins(*read_tables(spark, data_dir, "households", "members")), max_zoom
    )
    assert_same_rows(collect_rows(tree), expected_tree(data_dir, max_zoom))


def test_geocoding_fills_only_missing_coordinates(spark, tables, output_dir):
    address = {
        "address": "1 Made-Up Ave.",
        "city": "Sampleton",
        "state": "ZZ",
        "zip": "00000",
    }
    geocoded, no_longitude, no_address = make_households(
        [(1.0, 1.0), (2.0, None), (3.0, None)]
    )
    entry = address | {
        "entry_id": 1,
        "address": "1  MADE-UP ave",
        "latitude": 9.0,
        "longitude": 9.0,
    }
    data_dir = tables(
        households=[geocoded | address, no_longitude | address, no_address],
        gazetteer=[entry],
    )
    geocode_addresses(spark, data_dir, output_dir)
    assert collect_by_key(
        read_table(spark, output_dir, "households"), "id", "latitude"
    ) == {"0": 1.0, "1": 9.0, "2": 3.0}
