"""Check the distributed graph and similarity algorithms against brute force, forcing salting for high-degree nodes."""

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest

from firmwatch.operators.flatten import flatten_officers
from firmwatch.operators.graph import boards
from firmwatch.operators.graph.boards import find_co_director_pairs
from firmwatch.operators.graph.clusters import (
    find_network_components,
    cluster_officer_identities,
)
from firmwatch.operators.graph.components import connected_components
from firmwatch.operators.graph.spread import (
    compute_insolvency_distance,
    propagate_insolvency_exposure,
)
from firmwatch.operators.names import find_similar_company_names
from tests.support import (
    LINKS_SCHEMA,
    make_enrichment_row,
    make_df,
    make_officer_appointment,
    collect_sorted_rows,
)


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def compute_hop_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_bfs_on_chain_star_and_random_edges(strained):
    rng = random.Random(2)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(150)
    ]
    edges += [
        (f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)
    ] + [("alone", "alone")]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(
            make_df(strained, "source STRING, target STRING", edges * 2), 40
        )
    ):
        nodes_by_component[component].append(node)
    neighbours = build_adjacency_list(edges)
    assert set(map(tuple, nodes_by_component.values())) == {
        tuple(sorted(compute_hop_distances(node, neighbours))) for node in neighbours
    }


def test_officer_and_company_with_same_id_are_distinct_nodes(spark):
    enrichment_rows = [
        make_enrichment_row(
            "3",
            posts=[
                make_officer_appointment("2", resigned_on="2020-01-01"),
                make_officer_appointment("x", "corporate-director"),
                make_officer_appointment(None),
            ],
        )
    ]
    links_df = make_df(
        spark, LINKS_SCHEMA, [("x", "1"), ("x", "2"), ("2", "4"), ("y", None)]
    )
    assert collect_sorted_rows(
        find_network_components(
            flatten_officers(make_df(spark, "company_enrichment", enrichment_rows)),
            links_df,
        )
    ) == [
        ("1", "1", 2, 1),
        ("2", "1", 2, 1),
        ("3", "3", 2, 1),
        ("4", "3", 2, 1),
    ]


def test_identities_cluster_transitively_by_person_number_and_name(spark):
    birth_fields = {"date_of_birth": {"year": 1970, "month": 1}}
    appointments = [
        make_officer_appointment("a", person_number="7"),
        make_officer_appointment(
            "b", person_number="7", name="O'NEIL, Zo\xeb", **birth_fields
        ),
        make_officer_appointment(
            "c", person_number="", name="oneil zo\xcb", **birth_fields
        ),
        make_officer_appointment(
            "d", person_number="", name="ONEIL, Zoe", **birth_fields
        ),
        make_officer_appointment("e", name="ONEIL, Zoe"),
    ]
    links = [
        ("a", "1", "liquidation"),
        ("c", "1", "liquidation"),
        ("c", "2", "receivership"),
        ("d", "3", "dissolved"),
    ]
    officers_df = flatten_officers(
        make_df(
            spark, "company_enrichment", [make_enrichment_row("1", posts=appointments)]
        )
    )
    assert collect_sorted_rows(
        cluster_officer_identities(officers_df, make_df(spark, LINKS_SCHEMA, links))
    ) == [
        *((key, "a", 3, 2) for key in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


@pytest.fixture(scope="module")
def network():
    """Return the links, adjacency list and insolvent nodes of a test graph.

    The graph has a high-degree officer, a high-degree company, a chain and an isolated component.
    """
    rng = random.Random(3)
    pairs = [(f"o{rng.randrange(30)}", f"c{rng.randrange(30)}") for _ in range(50)]
    pairs += [("busy", f"c{n}") for n in range(0, 30, 2)] + [
        (f"o{n}", "c1") for n in range(12)
    ]
    pairs += [
        ("x", "c2"),
        ("x", "far1"),
        ("y", "far1"),
        ("y", "far2"),
        ("island", "island"),
    ]
    links = [(*pair, "active") for pair in pairs] + [
        ("o1", "c3", "liquidation"),
        ("o20", "c5", "administration"),
    ]
    neighbours = build_adjacency_list(
        (("officer", officer), ("company", company)) for officer, company, _ in links
    )
    return (
        [*links, ("o1", None, "liquidation")],
        neighbours,
        [("company", "c3"), ("company", "c5")],
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_distance_to_nearest_insolvent_company_matches_bfs(request, session, network):
    links, neighbours, insolvent_nodes = network
    hops_by_source = {
        source[1]: compute_hop_distances(source, neighbours)
        for source in insolvent_nodes
    }
    expected = [
        (
            node[1],
            *min(
                (
                    (hops[node] // 2, source)
                    for source, hops in hops_by_source.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in sorted(neighbours)
        if node[0] == "company"
    ]
    assert (
        collect_sorted_rows(
            compute_insolvency_distance(
                make_df(request.getfixturevalue(session), LINKS_SCHEMA, links)
            )
        )
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_exposure_matches_synchronous_power_iteration(strained, network, iterations):
    links, neighbours, insolvent_nodes = network
    exposure = seed_scores = {
        node: float(node in insolvent_nodes) for node in sorted(neighbours)
    }
    for _ in range(iterations):
        exposure = {
            node: 0.15 * seed_score
            + 0.85
            * sum(
                exposure[neighbour] / len(neighbours[neighbour])
                for neighbour in neighbours[node]
            )
            for node, seed_score in seed_scores.items()
        }
    assert collect_sorted_rows(
        propagate_insolvency_exposure(
            make_df(strained, LINKS_SCHEMA, links), iterations
        )
    ) == [
        (*node, len(neighbours[node]), pytest.approx(value))
        for node, value in exposure.items()
    ]


def test_co_director_pairs_match_brute_force(strained):
    rng = random.Random(4)

    def random_date():
        return (
            None
            if rng.random() < 0.15
            else date(1960, 1, 1) + timedelta(days=1000 * rng.randrange(36))
        )

    links = [
        (
            f"o{rng.randrange(40)}",
            f"c{int(rng.expovariate(0.15))}",
            rng.choice([None, *["active"] * 20, "liquidation"]),
            random_date(),
            random_date(),
        )
        for _ in range(400)
    ]
    insolvent_companies = {
        company for _, company, status, *_ in links if status == "liquidation"
    }
    companies_by_pair = defaultdict(set)
    for left, right in combinations(sorted(links, key=lambda link: link[0]), 2):
        overlaps = all(
            (a[3] or date.min) <= (b[4] or date.max)
            for a, b in ((left, right), (right, left))
        )
        if left[0] != right[0] and left[1] == right[1] and overlaps:
            companies_by_pair[left[0], right[0]].add(left[1])
    expected = sorted(
        (*pair, len(companies), len(companies & insolvent_companies))
        for pair, companies in companies_by_pair.items()
        if len(companies) > 1
    )
    assert len(expected) > 50
    assert (
        collect_sorted_rows(
            find_co_director_pairs(
                make_df(strained, LINKS_SCHEMA, links * 2), crowded_posts=20
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_similar_names_match_brute_force_jaccard(strained, threshold):
    rng = random.Random(5)
    names = [
        "AB",
        "ABC",
        "abc ltd.",
        "ABCD",
        "ABCDEF",
        "ABCDEFG",
        "LTD PLC",
        "Stra\xdfe Ltd Ltd 7",
        "STRA E 7",
        "AAAAAA",
        "AAA",
        None,
    ]
    for length in (6, 12, 25, 38, 42, 46, 120, 190, 210, 240):
        base_name = "".join(rng.choices("ABCDEFGHIJKLMNOP  ", k=length))
        names += [
            base_name[
                rng.randrange(length // 8 + 1) : length - rng.randrange(length // 5 + 1)
            ]
            for _ in range(8)
        ]

    def extract_trigrams(name):
        words = [word.upper() for word in re.findall("[A-Za-z0-9]+", name or "")]
        normalized_name = " ".join(
            word for word in words if word not in ("LIMITED", "LTD", "PLC", "LLP")
        )
        return {
            normalized_name[start : start + 3]
            for start in range(len(normalized_name) - 2)
        }

    expected = [
        (f"f{i}", f"a{j}", len(left & right) / len(left | right))
        for (i, left), (j, right) in product(
            enumerate(map(extract_trigrams, names)), repeat=2
        )
        if left and len(left & right) / len(left | right) >= threshold
    ]
    companies = [
        (f"{prefix}{number}", name, status, status == "Active")
        for number, name in enumerate(names)
        for prefix, status in (("f", "Liquidation"), ("a", "Active"), ("x", "active"))
    ]
    schema = "company_number STRING, company_name STRING, company_status STRING, is_active BOOLEAN"
    assert collect_sorted_rows(
        find_similar_company_names(make_df(strained, schema, companies), threshold)
    ) == sorted(expected)


def test_pairs_sharing_only_one_large_board_are_not_materialized(spark, monkeypatch):
    def make_staggered_tenure(number):
        start_date = date(2000, 1, 1) + timedelta(days=2 * number)
        return start_date, start_date + timedelta(days=2 if number == 0 else 1)

    links = [
        (f"{number:04}", "together", "liquidation", date(2000, 1, 1), None)
        for number in range(2000)
    ]
    links += [
        (f"{number:04}", "in turn", "active", *make_staggered_tenure(number))
        for number in range(2001)
    ]
    checkpointed_dfs = []

    def checkpoint_spy(df, original=boards.checkpoint):
        checkpointed_dfs.append(original(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(boards, "checkpoint", checkpoint_spy)
    assert collect_sorted_rows(
        find_co_director_pairs(make_df(spark, LINKS_SCHEMA, links))
    ) == [("0000", "0001", 2, 1)]
    assert max(df.count() for df in checkpointed_dfs) <= len(links)
