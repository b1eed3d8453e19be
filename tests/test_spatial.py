"""Test nearest neighbours, complexes and hotspots against brute-force pairwise distances."""

import numpy as np
import pytest

from kelpline.functions.geo import EARTH_RADIUS_M
from kelpline.operators import complexes
from kelpline.operators.components import connected_components
from kelpline.operators.hotspots import find_hotspots
from kelpline.operators.neighbours import nearest_sites
from tests.support import collect_by_key

DEGREES_PER_METRE = 180 / np.pi / EARTH_RADIUS_M


def generate_scattered_positions(
    count: int, latitude: float, longitude: float, spread_m: float
) -> np.ndarray:
    return np.array([latitude, longitude]) + np.random.default_rng(count).normal(
        0, spread_m * DEGREES_PER_METRE, (count, 2)
    )


def generate_diagonal_site_rows(separation_m: float) -> np.ndarray:
    """Generate two dense parallel rows of sites on the equator whose bounding boxes poorly estimate their distance."""
    offsets_m = np.linspace(0, 400, 120)[:, None] * [0.6, 0.8]
    return np.vstack(
        [offsets_m, offsets_m + separation_m * np.array([0.8, -0.6])]
    ) * DEGREES_PER_METRE + [0.0, separation_m % 7]


SITE_LAYOUTS = {
    "reefs and strays": np.vstack(
        [
            generate_scattered_positions(150, 36, -122, 2500),
            generate_scattered_positions(80, 34, -119, 3),
            generate_scattered_positions(9, 20, 0, 3e6),
            [[36, 122]],
        ]
    ),
    "one spot": np.vstack(
        [
            np.tile([36.0, -122.0], (60, 1)),
            generate_scattered_positions(5, 36, -122, 400),
        ]
    ),
    "pole and date line": np.vstack(
        [
            generate_scattered_positions(30, 0, 180, 600),
            generate_scattered_positions(31, 0, -180, 600),
            [[89.999, longitude] for longitude in range(-180, 180, 40)],
        ]
    ),
    "chain": np.array(
        [
            [30 + (290 * step + 20 * (step // 70)) * DEGREES_PER_METRE, -120]
            for step in range(200)
        ]
    ),
    "two sites": np.array([[36.0, -122.0], [-36.0, 58.1]]),
}


def create_sites_df(spark, positions: np.ndarray):
    rows = [
        ("CA", f"{i:04d}", *position) for i, position in enumerate(positions.tolist())
    ]
    null_coordinate_rows = [
        ("WA", "no latitude", None, -122.0),
        ("WA", "no position", None, None),
    ]
    return spark.createDataFrame(
        rows + null_coordinate_rows,
        "state string, site_name string, latitude double, longitude double",
    )


def distances(positions: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(positions).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    sines = np.linalg.norm(np.cross(points[:, None], points[None]), axis=2)
    return EARTH_RADIUS_M * np.arctan2(sines, points @ points.T)


def assert_complexes_are_exact(spark, positions: np.ndarray) -> None:
    reachable = distances(positions) <= 300
    for _ in range(len(positions).bit_length()):
        reachable = reachable @ reachable
    expected = {
        f"{site:04d}": (f"{row.argmax():04d}", row.sum())
        for site, row in enumerate(reachable)
    }
    expected |= {name: (name, 1) for name in ("no latitude", "no position")}
    actual = collect_by_key(
        complexes.find_site_complexes(create_sites_df(spark, positions)), "site_name"
    )
    assert {
        name: (row.complex_site, row.complex_size) for name, row in actual.items()
    } == expected


@pytest.mark.parametrize("layout", SITE_LAYOUTS)
def test_nearest_sites_match_brute_force(spark, layout):
    expected = {}
    for site, row in enumerate(np.floor(distances(SITE_LAYOUTS[layout]) + 0.5)):
        neighbours = [
            neighbour
            for neighbour in np.argsort(row, kind="stable")
            if neighbour != site
        ]
        expected |= {
            (f"{site:04d}", rank): (f"{neighbour:04d}", row[neighbour])
            for rank, neighbour in enumerate(neighbours[:3], 1)
        }
    actual = collect_by_key(
        nearest_sites(create_sites_df(spark, SITE_LAYOUTS[layout])),
        "site_name",
        "neighbour_rank",
    )
    assert {
        key: (row.neighbour_site, row.distance_m) for key, row in actual.items()
    } == expected


@pytest.mark.parametrize("layout", SITE_LAYOUTS)
def test_complexes_match_brute_force(spark, layout):
    assert_complexes_are_exact(spark, SITE_LAYOUTS[layout])


def test_subdividing_dense_cells_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(complexes, "MAX_COMPARISONS", 16)
    assert_complexes_are_exact(
        spark,
        np.vstack(
            [generate_diagonal_site_rows(299.5), generate_diagonal_site_rows(300.5)]
        ),
    )


def test_connected_components_of_star_and_ring_graphs(spark):
    edges = [(0, leaf) for leaf in range(1, 300)] + [
        (1000 + step, 1000 + (step + 1) % 40) for step in range(40)
    ]
    labels = collect_by_key(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")), "node"
    )
    nodes_by_component = {}
    for node, row in labels.items():
        nodes_by_component.setdefault(row.component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(range(1000, 1040)),
        set(range(300)),
    ]


@pytest.mark.parametrize("layout", SITE_LAYOUTS)
def test_neighbourhood_aggregates_match_brute_force(spark, layout):
    sites_df = create_sites_df(spark, SITE_LAYOUTS[layout]).selectExpr(
        "*", "try_cast(site_name AS DOUBLE) % 7 AS level"
    )
    actual = (
        find_hotspots(sites_df, "level", radius_m=1_000).orderBy("site_name").collect()
    )
    in_radius = distances(SITE_LAYOUTS[layout]) <= 1_000
    assert [row.sites_nearby for row in actual] == in_radius.sum(axis=1).tolist()
    assert [row.local_mean for row in actual] == pytest.approx(
        in_radius @ (np.arange(len(in_radius)) % 7) / in_radius.sum(1)
    )
