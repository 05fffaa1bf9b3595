"""Test the graph operators and identity queries against pure-Python graph traversals."""

import random
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from instalake.operators.graphs import (
    TASK_EDGES_SETTING,
    connected_components,
    find_nearest_sources,
)
from instalake.plans.fraud import identities
from instalake.session import configured
from instalake.workspace import new_scratch_path, short_lived
from tests.brute_force import find_connected_components, build_adjacency
from tests.support import assert_same_rows, records, table


@pytest.fixture
def edges():
    """Return edges forming a long shuffled chain, a star, a cycle and a self-loop."""
    chain = random.Random(3).sample(range(300), 300)
    return [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]


def search(adjacency, sources):
    visited = {}
    frontier = {source: (0, source) for source in sources}
    while frontier:
        visited |= frontier
        candidates = defaultdict(list)
        for node, (hops, source) in frontier.items():
            for neighbour in adjacency[node] - visited.keys():
                candidates[neighbour].append((hops + 1, source))
        frontier = {node: min(visits) for node, visits in candidates.items()}
    return visited


def build_identity_graph(data_dir):
    phone_person_pairs = {
        (row["ctn"], row["iin"]) for row in records(data_dir, "applications")
    }
    blacklist = {row["phone"] for row in records(data_dir, "blacklist")} - {None}
    links = [
        (("phone", ctn), ("person", iin))
        for ctn, iin in phone_person_pairs
        if None not in (ctn, iin)
    ]
    return phone_person_pairs, blacklist, links


def test_connected_components_cleans_up_intermediate_files(spark, edges):
    with short_lived(spark):
        components_df = connected_components(
            table(spark, "src bigint, dst bigint", edges)
        )
        remaining_files = Path(new_scratch_path(spark, "any")).parent.rglob("*.parquet")
        assert {path.as_uri() for path in remaining_files} == set(
            components_df.inputFiles()
        )


@pytest.mark.parametrize("task_edges", ["0", "100"])
def test_connected_components(spark, edges, task_edges):
    with configured(spark, {TASK_EDGES_SETTING: task_edges}):
        rows = connected_components(
            table(spark, "src bigint, dst bigint", edges)
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in rows:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


@pytest.mark.parametrize("task_edges", ["150", "1000"])
def test_nearest_sources(spark, edges, task_edges):
    sources = [edges[100][0], edges[200][0], 950, 940, 7777]
    with configured(spark, {TASK_EDGES_SETTING: task_edges}):
        nearest_df = find_nearest_sources(
            table(spark, "src bigint, dst bigint", edges),
            table(spark, "node bigint", zip(sources)),
        )
    assert_same_rows(
        nearest_df,
        [
            (node, *visit)
            for node, visit in search(build_adjacency(edges), sources).items()
        ],
    )


def test_identity_rings(spark, any_dir):
    phone_person_pairs, blacklist, links = build_identity_graph(any_dir)
    self_loops = [
        (("person", iin),) * 2 for _, iin in phone_person_pairs if iin is not None
    ]
    expected = []
    for ring in find_connected_components(links + self_loops):
        people, phones = (
            {node_id for node_type, node_id in ring if node_type == target_type}
            for target_type in ("person", "phone")
        )
        expected += [
            (iin, min(people), len(people), len(phones), len(phones & blacklist))
            for iin in people
        ]
    assert_same_rows(identities.identity_rings(spark, any_dir), expected)


def test_blacklist_distance(spark, any_dir):
    phone_person_pairs, blacklist, links = build_identity_graph(any_dir)
    nearest = search(
        build_adjacency(links),
        {("phone", ctn) for ctn, _ in phone_person_pairs if ctn in blacklist},
    )
    expected = [
        (node_id, hops // 2, source[1])
        for (node_type, node_id), (hops, source) in nearest.items()
        if node_type == "phone"
    ]
    assert_same_rows(identities.blacklist_distance(spark, any_dir), expected)


def test_risk_propagation_matches_twenty_synchronous_iterations(spark, any_dir):
    _, blacklist, links = build_identity_graph(any_dir)
    adjacency = build_adjacency(links)
    scores = dict.fromkeys(adjacency, 0.0)
    for _ in range(20):
        scores = {
            (node_type, node_id): 0.15 * (node_type == "phone" and node_id in blacklist)
            + 0.85 * fmean(scores[neighbour] for neighbour in neighbours)
            for (node_type, node_id), neighbours in adjacency.items()
        }
    expected = [
        (node[1], len(adjacency[node]), score)
        for node, score in scores.items()
        if node[0] == "person"
    ]
    assert_same_rows(identities.blacklist_risk_spread(spark, any_dir), expected)


def test_job_count_is_bounded_when_chain_exceeds_task_edge_limit(spark):
    edges = [(node, node + 1) for node in range(1000)] + [
        (300, 700),
        (500, 2000),
        (40, 42),
        (990, 3000),
        (3000, 995),
    ]
    spark.sparkContext.setJobGroup("chain", "a long chain")
    with configured(spark, {TASK_EDGES_SETTING: "1000"}):
        nearest_df = find_nearest_sources(
            table(spark, "src bigint, dst bigint", edges),
            table(spark, "node bigint", [(0,)]),
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 200
    assert_same_rows(
        nearest_df,
        [(node, *visit) for node, visit in search(build_adjacency(edges), [0]).items()],
    )
