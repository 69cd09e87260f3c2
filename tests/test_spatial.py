"""Compare the spatial and graph operators with brute-force implementations on edge-case layouts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hazeline.functions.geo import to_cartesian
from hazeline.operators.boxes import join_points_to_boxes
from hazeline.operators.components import connected_components
from hazeline.operators.proximity import cluster_by_distance, find_nearest_within
from tests.builders import make_df, table, collect_sorted_tuples

# A typical location, the antimeridian, the North Pole, and the origin, where grid indices change sign.
CENTRES = [(34.0, -118.0), (-17.0, 180.0), (89.99, 0.0), (0.0, 0.0)]


def generate_positions(seed, points_per_centre, std_devs):
    rng = random.Random(seed)
    positions = []
    for lat, lon in CENTRES:
        for _ in range(points_per_centre):
            std_dev = rng.choice(std_devs)
            sampled_lon = (
                rng.uniform(-180, 180) if lat > 89 else rng.gauss(lon, std_dev)
            )
            positions.append(
                (min(rng.gauss(lat, std_dev), 90.0), (sampled_lon + 180) % 360 - 180)
            )
    return positions + positions[:5]


def make_points_df(positions, time_steps=None):
    rows = [
        (n, lat, lon, time_steps[n] if time_steps else 0)
        for n, (lat, lon) in enumerate(positions)
    ]
    return make_df("id long, lat double, lon double, step int", *rows).withColumn(
        "point", to_cartesian("lat", "lon")
    )


def haversine(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    hav_angle = (
        np.sin((lat_a - lat_b) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def reference_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return group_nodes_by_label(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_point_in_box_join_matches_brute_force_for_all_box_sizes():
    rng = random.Random(1)
    points = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(300)]
    points += [(1.0, 1.0), (0.0, 0.0), (500.0, 1e300), (None, 1.0)]
    box_specs = [
        (rng.uniform(-3, 3), rng.uniform(-3, 3), 10 ** rng.uniform(-2, 1))
        for _ in range(80)
    ]
    boxes = [
        (lon, lat, lon + size, lat + size * rng.random())
        for lon, lat, size in box_specs
    ]
    boxes += [
        (1.0, 1.0, 1.0, 1.0),
        (-1.0, -1.0, 0.0, 0.0),
        (1.0, -1.0, -1.0, 1.0),
        (-1e308, -1e308, 1e308, 1e308),
    ]
    joined_df = join_points_to_boxes(
        make_df(
            "id long, latitude double, longitude double",
            *((n, *p) for n, p in enumerate(points))
        ),
        table("aq_boxes", *((n, *box) for n, box in enumerate(boxes))),
    )
    assert collect_sorted_tuples(joined_df, "box_id", "id") == [
        (box_id, point_id)
        for box_id, (west, south, east, north) in enumerate(boxes)
        for point_id, (lat, lon) in enumerate(points)
        if lat is not None and west <= lon <= east and south <= lat <= north
    ]


@pytest.mark.parametrize("leaf_size", [4, 1000], ids=["crowded", "sparse"])
def test_nearest_neighbour_matches_brute_force(leaf_size):
    probes = generate_positions(1, 60, [0.001, 0.1, 0.5])
    targets = generate_positions(2, 60, [0.001, 0.05, 0.1])
    nearest_df = find_nearest_within(
        make_points_df(probes), make_points_df(targets), "id", 25.0, leaf_size
    ).toDF("point", "target", "km")
    actual = collect_sorted_tuples(
        make_points_df(probes).join(nearest_df, "point"), "id", "target", "km"
    )

    distances = haversine(probes, targets)
    expected = [
        (n, row.round(8).argmin(), row.min())
        for n, row in enumerate(distances)
        if row.min() <= 25
    ]
    assert 0 < len(expected) < len(probes)
    assert actual == [
        (probe, target, pytest.approx(km, abs=1e-6)) for probe, target, km in expected
    ]


def test_nearest_neighbour_breaks_ties_by_lowest_id():
    for targets in ([(10.0, 20.1), (10.0, 19.9)], [(10.0, 19.9), (10.0, 20.1)]):
        assert collect_sorted_tuples(
            find_nearest_within(
                make_points_df([(10.0, 20.0)]), make_points_df(targets), "id", 25.0
            ),
            "id",
        ) == [(0,)]


@pytest.mark.parametrize(
    ("leaf_size", "n_steps"),
    [(2, 1), (1000, 1), (2, 8)],
    ids=["crowded", "sparse", "in time"],
)
def test_clusters_match_brute_force(leaf_size, n_steps):
    positions = generate_positions(3, 250, [0.002, 0.02, 0.04])
    rng = random.Random(4)
    time_steps = [rng.randrange(n_steps) for _ in positions]
    clustered_df = cluster_by_distance(
        make_points_df(positions, time_steps),
        1.0,
        "step" if n_steps > 1 else None,
        leaf_size,
    )

    adjacency = (haversine(positions, positions) <= 1) & (
        abs(np.subtract.outer(time_steps, time_steps)) <= 1
    )
    assert group_nodes_by_label(
        collect_sorted_tuples(clustered_df, "id", "cluster")
    ) == reference_connected_components(np.argwhere(adjacency).tolist())


def test_connected_components_match_reference_with_small_edge_batches(set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(5)
    chain = [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    edges = [*zip(chain, chain[1:]), *((0, leaf) for leaf in range(1, 200))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(200)
    ]
    components_df = connected_components(
        make_df("a long, b long", *edges, (0, 0), edges[0]), edges_at_once=1
    )
    assert group_nodes_by_label(
        collect_sorted_tuples(components_df)
    ) == reference_connected_components(edges)
