"""Compare the threshold search for the closest pairs with brute-force counts over all pairs."""

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from kithstar.operators.closest_pairs import (
    find_closest_pairs,
    find_closest_pairs_with_ties,
)
from kithstar.sources.scratch import scratch_scope
from tests.support import computed, rows


def symmetrize_edges(edges) -> list[tuple[int, int]]:
    return [link for a, b in edges for link in ((a, b), (b, a))]


def build_random_graph(user_count: int = 3_000) -> list[tuple[int, int]]:
    rng = random.Random(0)
    return symmetrize_edges(
        rng.sample(range(user_count), 2) for _ in range(2 * user_count)
    )


def build_star_graphs(centres: range, leaf_count: int) -> list[tuple[int, int]]:
    """Build a chain of star graphs whose centres have long friend lists but share no leaves."""
    return [
        *symmetrize_edges(itertools.pairwise(centres)),
        *(
            (centre, -centre * 1_000 - n)
            for centre in centres
            for n in range(leaf_count)
        ),
    ]


GRAPHS = {
    "one_clique": [
        *build_random_graph(),
        *symmetrize_edges(itertools.combinations(range(5_000, 5_030), 2)),
    ],
    "misleading_lengths": [
        *build_random_graph(),
        *build_star_graphs(range(6_000, 6_120), 60),
        *symmetrize_edges(itertools.combinations(range(5_000, 5_012), 2)),
        *[(7, 8), (8, 7), (9, None), (9, 9)] * 200,
        (6_000, 1),
        (1, 6_000),
        (6_001, 2),
    ],
    # Users 1 and 2 have self-loops, so their short lists overlap completely. Their lower ids win the tie-break.
    "tie_at_the_bar": [
        *((user, friend) for user in (1, 2) for friend in (1, 2, 3)),
        *build_star_graphs(range(10, 30), 9),
        *((centre, friend) for centre in range(10, 30) for friend in (40, 41, 42)),
        *symmetrize_edges((user, user + 1) for user in range(100, 500, 2)),
    ],
    "nothing_shared": [*build_star_graphs(range(50, 70), 5), (1, 2), (3, 3)],
}


def brute_force_pair_counts(
    links: list[tuple], one_sided: str
) -> list[tuple[int, int, int]]:
    adjacency = defaultdict(set)
    for user, friend in links:
        adjacency[user] |= {friend} - {None}

    def count_mutual(a: int, b: int) -> int:
        if a != b and a in adjacency[b] and b in adjacency[a]:
            return len(adjacency[a] & adjacency[b])
        return (
            len(adjacency[a if b in adjacency[a] else b])
            if one_sided == "own_list"
            else 0
        )

    pairs = {tuple(sorted(link)) for link in links if None not in link}
    return sorted(
        ((a, b, count_mutual(a, b)) for a, b in pairs), key=lambda row: (-row[2], row)
    )


def search(workbench, graph: str, one_sided: str, k: int):
    """Return the top-k pairs, the top-k pairs with ties, and the number of pairs counted per pass for the latter."""
    session = workbench.tight if graph == "tie_at_the_bar" else workbench.spark
    links = session.createDataFrame(
        pa.table(list(zip(*GRAPHS[graph], strict=True)), ["user_id", "friend_id"])
    )
    with scratch_scope() as tables:
        top_with_ties = sorted(rows(find_closest_pairs_with_ties(links, k, one_sided)))
    return (
        sorted(rows(find_closest_pairs(links, k, one_sided))),
        top_with_ties,
        [table.rows for table in tables if "two_sided" in table.frame.columns],
    )


def make_test_case(*args):
    return pytest.param(*args, marks=computed(search, *args))


@pytest.mark.parametrize(
    ("graph", "one_sided", "k"),
    [
        *(make_test_case(graph, "empty", 5) for graph in GRAPHS),
        make_test_case("misleading_lengths", "own_list", 10),
        make_test_case("nothing_shared", "empty", 500),
    ],
)
def test_threshold_search_matches_brute_force(outcome, graph, one_sided, k):
    (top, top_with_ties, pairs_per_pass), counts = outcome, brute_force_pair_counts(
        GRAPHS[graph], one_sided
    )
    assert top == [(position, *row) for position, row in enumerate(counts[:k])]
    top_counts = [count for *_, count in counts[:k]]
    assert top_with_ties == sorted(
        (*row, top_counts.index(row[2]) + 1) for row in counts if row[2] in top_counts
    )
    if graph in ("one_clique", "misleading_lengths") and one_sided == "empty":
        assert (
            len(pairs_per_pass) == 1 + (graph != "one_clique")
            and sum(pairs_per_pass) < len(counts) / 10
        )
