"""Tests for graph jobs, covering brute-force comparisons, long paths and POI names shared by many places."""

import random

import pytest

from tests.support import assert_same_rows, collect_tuples
from waycairn.operators import place_graph
from waycairn.operators.similar_places import find_similar_places
from waycairn.plans import graph


def make_links_df(tables, pois_by_place):
    return tables.of(
        "place string, poi string",
        [(place, poi) for place, pois in pois_by_place.items() for poi in pois],
    )


def names(tables, places):
    return tables.of("place string", [(place,) for place in places])


def make_place_chain(places):
    return {
        place: {f"{places[0]}{i}", f"{places[0]}{i + 1}"}
        for i, place in enumerate(places)
    }


@pytest.mark.parametrize(
    "most_draws, common_places, sorted_names",
    [(7, 1, 1000), (7, 6, 1000), (7, 6, 3), (7, 1000, 1000), (30, 6, 1000)],
)
def test_similar_places_match_brute_force_regardless_of_name_frequency(
    tables, most_draws, common_places, sorted_names
):
    rng = random.Random(11)
    pois_by_place = {
        f"p{i:03d}": {
            f"n{int(rng.paretovariate(0.45)) % 120}"
            for _ in range(rng.randint(1, most_draws))
        }
        for i in range(250)
    }
    expected = []
    for place, pois in pois_by_place.items():
        overlaps = [
            (len(pois & other_pois), len(pois | other_pois), other)
            for other, other_pois in pois_by_place.items()
            if other != place
        ]
        top_matches = sorted(
            (-shared / union, -shared, other)
            for shared, union, other in overlaps
            if shared
        )[:5]
        expected += [
            (place, rank, other, -shared, -score)
            for rank, (score, shared, other) in enumerate(top_matches, start=1)
        ]

    similar_df = find_similar_places(
        make_links_df(tables, pois_by_place),
        common_places=common_places,
        sorted_names=sorted_names,
    )
    assert_same_rows(collect_tuples(similar_df), expected)


def test_connected_components_span_long_paths_and_hubs(tables):
    path = random.Random(1).sample([f"c{i:02d}" for i in range(40)], 40)
    hub_places = [f"h{i:02d}" for i in range(60)]
    pois_by_place = {
        **make_place_chain(path),
        **{place: {"hub"} for place in hub_places},
        "alone": {"x", "y"},
    }

    areas_df = place_graph.find_connected_areas(
        names(tables, [*pois_by_place, "bare"]), make_links_df(tables, pois_by_place)
    )
    assert collect_tuples(areas_df) == sorted(
        [(place, "c00", 40, 41) for place in path]
        + [(place, "h00", 60, 1) for place in hub_places]
        + [("alone", "alone", 1, 2), ("bare", "bare", 1, 0)]
    )


def test_hop_distances_use_nearest_origin_and_break_ties_by_name(tables):
    pois_by_place = {
        **make_place_chain(["z", "m1", "m2", "m3", "a", "m4"]),
        "island": {"x"},
    }
    hops_df = place_graph.compute_hop_distances(
        names(tables, ["z", "a", "absent"]),
        names(tables, pois_by_place),
        make_links_df(tables, pois_by_place),
    )
    assert collect_tuples(hops_df) == [
        ("a", 0, "a"),
        ("island", None, None),
        ("m1", 1, "z"),
        ("m2", 2, "a"),
        ("m3", 1, "a"),
        ("m4", 1, "a"),
        ("z", 0, "z"),
    ]


def test_merge_is_idempotent_and_distinguishes_nodes_by_label(tables, warehouse):
    facts = [
        ("Hill", "Kite", "wikipedia"),
        ("Hill", "Kite", "gbif"),
        ("Hill", "", "wikipedia"),
    ] * 2
    silver_df = tables.of("place string, poi string, source string", facts)
    for _ in range(2):
        graph.merge_facts(warehouse, names(tables, ["Bare"]), silver_df)

    edges_df = warehouse.table(graph.EDGES).read()
    assert collect_tuples(edges_df) == [
        ("Hill", "HAS_POI", "Kite"),
        ("Hill", "OBSERVED", "Kite"),
    ]
    assert collect_tuples(warehouse.table(graph.NODES).read()) == [
        ("POI", "Kite"),
        ("Place", "Bare"),
        ("Place", "Hill"),
        ("Species", "Kite"),
    ]
    assert collect_tuples(
        place_graph.related_pois(place_graph.get_poi_links(edges_df))
    ) == [("Hill", 1, "Kite", 1)]
