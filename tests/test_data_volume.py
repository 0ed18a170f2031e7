"""Check shuffle, spill and output volumes with broadcast joins disabled. All data is synthetic."""

import contextlib
import itertools
import random
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kithstar import schemas, settings
from kithstar.graph import circles, communities, components
from kithstar.graph.distances import requested_pair_distance
from kithstar.graph.estimates import estimate_reach
from kithstar.graph.neighbourhoods import friendship_strength
from kithstar.graph.network import Network
from kithstar.graph.pagerank import user_pagerank
from kithstar.jobs import all_reports, upkeep
from kithstar.jobs.merges import upsert_reviews
from kithstar.models.embeddings import compute_user_embeddings
from kithstar.models.fakes import score_fake_reviews
from kithstar.models.recommendations import recommend_businesses
from kithstar.operators.changes import recount_changed_pairs
from kithstar.operators.co_reviews import find_co_reviewed_businesses
from kithstar.operators.paged_lists import PagedLists
from kithstar.operators.skew import MIN_KEPT_ROWS, HotKeys
from kithstar.sources.delivery import TextLoader
from kithstar.sources.scratch import materialize, scratch_scope
from tests import brute_force
from tests.support import collect_by_key, computed, rows, write_text, read_output_lines

USERS = 2_000


def large_data_session(workbench):
    session = workbench.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(settings.BROADCAST_ROWS.key, 1)
    return session


@contextlib.contextmanager
def measured(session):
    """Measure the ``rows`` shuffled and the ``bytes`` shuffled, spilled and written by Spark jobs run in the block."""
    context = session.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty(120_000)
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages do no I/O, and Spark may evict them from the status store at any time.
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stage_data = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["rows"] += stage_data.shuffleWriteRecords()
            metrics["bytes"] += (
                stage_data.shuffleWriteBytes()
                + stage_data.diskBytesSpilled()
                + stage_data.outputBytes()
            )
    assert metrics["bytes"]


def build_ring_links(session, width):
    """Build a ring lattice in which each user links to the ``width`` nearest users on either side."""
    offsets = session.range(USERS).selectExpr(
        "id AS user_id", f"explode(sequence(-{width}, {width})) AS step"
    )
    return materialize(
        offsets.filter("step <> 0").selectExpr(
            "user_id", f"pmod(user_id + step, {USERS}) AS friend_id"
        )
    )


def measure_ring_reach(workbench):
    session = large_data_session(workbench)
    network = Network.of(build_ring_links(session, 60))
    with measured(session) as metrics:
        return rows(estimate_reach(network)), metrics


def sweep_a_ring(workbench):
    session = large_data_session(workbench)
    level = communities._Level.of_users(Network.of(build_ring_links(session, 10)))
    with scratch_scope() as tables, measured(session) as metrics:
        level.improve(level.nodes.selectExpr("*", "node AS group"), 0.05, 0)
        return sum("regret" in table.metrics for table in tables), metrics


@computed(sweep_a_ring)
def test_modularity_sweep_shuffles_each_edge_once(outcome):
    sweeps, metrics = outcome
    assert sweeps > 1 and metrics["rows"] < (1 + 1.3 * sweeps) * 21 * USERS


def write_both_pair_reports(workbench):
    folder = workbench.new_folder()
    adjacency = write_text(folder / "adjacency", "1\t2,3", "2\t1,3", "3\t1,2,4")
    arguments = all_reports.RunArguments(adjacency, "", "", "", "", 1, 2, "", "", None)
    runner = all_reports._ReportRunner(
        TextLoader(workbench.spark), arguments, f"{folder}/reports"
    )
    with scratch_scope() as tables:
        reports = [
            sorted(read_output_lines(runner.finished(name)))
            for name in all_reports.REPORTS[:2]
        ]
        return reports, sum("members" in table.metrics for table in tables)


@computed(write_both_pair_reports)
def test_reports_aggregate_friend_lists_once_per_run(outcome):
    (lists, counts), aggregation_count = outcome
    assert lists == ["1,2\t3", "1,3\t2", "2,3\t1", "3,4\t"]
    assert counts == ["1,2\t1", "1,3\t1", "2,3\t1", "3,4\t0"]
    assert aggregation_count == 1


REVIEWS = 20_000


def build_baseline_reviews(session):
    """Build reviews with no review rings, bursts or duplicate versions, and at most one per author per day."""
    return materialize(
        session.range(REVIEWS).selectExpr(
            "md5(string(id)) AS review_id",
            "md5(string(id % 199)) AS user_id",
            "md5(string(id % 101)) AS business_id",
            "3D AS stars",
            "timestamp_seconds(id div 100 * 86400) AS reviewed_at",
        )
    )


def score_plain_reviews(workbench):
    session = large_data_session(workbench)
    reviews = build_baseline_reviews(session)
    with measured(session) as metrics:
        return (
            rows(
                score_fake_reviews(
                    reviews, reviews.select("business_id"), reviews.select("user_id")
                )
            ),
            metrics,
        )


@computed(score_plain_reviews)
def test_baseline_reviews_skip_joins_for_rare_fraud_signals(outcome):
    scores, metrics = outcome
    assert Counter(row[3:] for row in scores) == {(0.0, ""): REVIEWS}
    assert metrics["bytes"] < 350 * REVIEWS


def recount_a_ring(workbench):
    """Recount pairs after every user gains ten friends and the link between users 0 and 500 is removed."""
    session = large_data_session(workbench)
    links = build_ring_links(session, 10)
    changes = build_ring_links(session, 5).union(session.sql("SELECT 0L, 500L"))
    with measured(session) as metrics:
        return collect_by_key(recount_changed_pairs(links, changes), 2), metrics


@computed(recount_a_ring)
def test_recount_does_not_shuffle_a_row_per_change_and_friend(outcome):
    counts, metrics = outcome
    assert counts.pop((0, 500)) is None
    assert counts == {
        tuple(sorted((user, (user + step) % USERS))): 19 - step
        for user in range(USERS)
        for step in range(1, 11)
    }
    assert metrics["rows"] < 10 * 20 * USERS


def correct_some_reviews(workbench):
    session = large_data_session(workbench)
    folder = workbench.new_folder()
    reviews = build_baseline_reviews(session)
    reviews.write.parquet(f"{folder}/stored")
    updates_path = write_text(
        folder / "delivery",
        *["::".join([*row[:3], "5.0"]) for row in rows(reviews.limit(2_000))],
    )
    with measured(session) as metrics:
        return (
            rows(
                upsert_reviews(
                    session, f"{folder}/stored", updates_path, f"{folder}/table"
                )
            ),
            metrics,
        )


@computed(correct_some_reviews)
def test_upsert_shuffles_unchanged_reviews_only_for_sorted_write(outcome):
    merged, metrics = outcome
    assert Counter((row[3], row[5]) for row in merged) == {
        (5.0, "updated"): 2_000,
        (3.0, "kept"): REVIEWS - 2_000,
    }
    assert metrics["bytes"] < 280 * REVIEWS


def test_component_search_bounds_buffer_size_for_wide_ids():
    def generate_edge_batches():
        for start in range(0, 2_000_000, 10_000):
            users = np.arange(start, start + 10_000)
            nodes = [
                pa.StructArray.from_arrays(
                    [users, users + offset], ["user_id", "friend_id"]
                )
                for offset in (1, 2)
            ]
            consumed.append(
                pa.record_batch(
                    [*nodes, 2 * users, 2 * users + 1],
                    ["node", "neighbour", "hash", "other"],
                )
            )
            yield consumed[-1]

    consumed = []
    roots = next(components._find_local_leaders(generate_edge_batches()))
    assert sum(batch.nbytes for batch in consumed) < 40 << 20
    assert roots.num_rows == 2 * sum(map(len, consumed))
    assert (
        roots["leader"].field("friend_id").to_numpy()
        == roots["node"].field("user_id").to_numpy() + 1
    ).all()


def align_with_a_hub(workbench):
    session = large_data_session(workbench)
    network = Network.of(
        build_ring_links(session, 10).union(
            session.range(USERS).selectExpr("id", "-1L")
        )
    )
    aligned = network.lists.aligned(
        network.friendships.filter("user_a = -1"), "user_a", "user_b"
    )
    mutual_count_expr = "size(array_intersect(left_members, right_members))"
    return rows(
        aligned.selectExpr("sum(size(right_members))", f"sum({mutual_count_expr})")
    )


@computed(align_with_a_hub)
def test_each_short_list_id_is_routed_to_one_hub_slice(outcome):
    assert outcome == [(21 * USERS, 20 * USERS)]


def merge_a_small_delivery(workbench):
    session = large_data_session(workbench)
    existing = build_baseline_reviews(session)
    updates = materialize(existing.limit(200).selectExpr("review_id", "5D AS stars"))
    with measured(session) as metrics:
        return (
            rows(
                upkeep._merge_by_key(existing, updates, "review_id").select(
                    "stars", "outcome"
                )
            ),
            metrics,
        )


@computed(merge_a_small_delivery)
def test_merge_shuffles_only_rows_with_matching_keys(outcome):
    merged, metrics = outcome
    assert Counter(merged) == {(5.0, "updated"): 200, (3.0, "kept"): REVIEWS - 200}
    assert metrics["rows"] < REVIEWS / 4


def vote_in_a_ring(workbench):
    """Return the labels and metrics with shuffle joins, then the labels with broadcast joins. All users link to 0."""
    session = large_data_session(workbench)
    session.conf.set(settings.HOT_KEY_ROWS.key, 500)
    network = Network.of(
        build_ring_links(session, 10).union(session.range(USERS).selectExpr("id", "0L"))
    )
    with measured(session) as metrics:
        labels = collect_by_key(
            communities.label_propagation_communities(network, votes=5)
        )
    session.conf.unset(settings.BROADCAST_ROWS.key)
    return (
        labels,
        metrics,
        collect_by_key(communities.label_propagation_communities(network, votes=5)),
    )


@computed(vote_in_a_ring)
def test_label_propagation_shuffles_each_message_once(outcome):
    labels, metrics, broadcast_labels = outcome
    assert labels == broadcast_labels and len(labels) == USERS
    assert metrics["rows"] < 210 * USERS


def break_two_triangles(workbench):
    session = large_data_session(workbench)
    triangles = materialize(
        session.range(0, 60_000, 3).selectExpr(
            "id AS low", "id + 1 AS middle", "id + 2 AS high"
        )
    )
    pruned_edges = materialize(
        session.sql("VALUES (0L, 1L), (30L, 32L) AS loose (user_a, user_b)")
    )
    with measured(session) as metrics:
        return (
            rows(circles._flag_broken_triangles(triangles, pruned_edges, 2, HotKeys())),
            metrics,
        )


@computed(break_two_triangles)
def test_truss_peeling_shuffles_only_triangles_near_pruned_edges(outcome):
    flagged, metrics = outcome
    assert len(flagged) == 20_000 and sorted(row[:3] for row in flagged if row[3]) == [
        (0, 1, 2),
        (30, 31, 32),
    ]
    assert metrics["rows"] < 200


def weigh_a_ring(workbench):
    session = large_data_session(workbench)
    network = Network.of(build_ring_links(session, 10))
    with measured(session) as metrics:
        return (
            rows(friendship_strength(network).select("mutual_count", "rarity_score")),
            metrics,
        )


@computed(weigh_a_ring)
def test_friendship_strength_does_not_shuffle_a_row_per_mutual_friend(outcome):
    scores, metrics = outcome
    counts, adamic_adar = np.array(scores).T
    assert Counter(counts) == dict.fromkeys(range(9, 19), USERS) and np.allclose(
        adamic_adar, counts / np.log(20)
    )
    assert metrics["rows"] < counts.sum() / 2


def gather_single_pieces(workbench):
    session = large_data_session(workbench)
    chunks = session.range(20_001).selectExpr(
        "id % 20000 AS owner", "array(id + 2, id + 1, id) AS items"
    )
    lists = PagedLists.of(chunks)
    with measured(session) as metrics:
        return collect_by_key(lists.whole("items")), metrics


@computed(gather_single_pieces)
def test_single_chunk_lists_are_not_shuffled(outcome):
    lists, metrics = outcome
    assert lists.pop(0) == [0, 1, 2, 20_000, 20_001, 20_002]
    assert lists == {owner: [owner, owner + 1, owner + 2] for owner in range(1, 20_000)}
    assert metrics["rows"] < 200


def recount_a_large_batch(workbench):
    """Recount pairs after removing each user's link to the next, adding a self-loop on 0 and unlinking 0 and 500."""
    session = large_data_session(workbench)
    removed = materialize(
        session.range(USERS).selectExpr(
            "id AS user_id", f"(id + 1) % {USERS} AS friend_id"
        )
    )
    links = (
        build_ring_links(session, 8)
        .join(removed, removed.columns, "anti")
        .union(session.sql("SELECT 0L, 0L"))
    )
    with measured(session) as metrics:
        return (
            collect_by_key(
                recount_changed_pairs(
                    links, removed.union(session.sql("VALUES (0L, 0L), (0L, 500L)"))
                ),
                2,
            ),
            metrics,
        )


@computed(recount_a_large_batch)
def test_recount_skips_lookup_when_batch_affects_all_lists(outcome):
    counts, metrics = outcome
    steps = {*range(-8, 0), *range(2, 9)}
    overlaps = {
        step: len(steps & {step + next_step for next_step in steps}) if step > 1 else 0
        for step in range(1, 9)
    }
    exact = {
        tuple(sorted((user, (user + step) % USERS))): overlaps[step]
        for user in range(USERS)
        for step in overlaps
    }
    with_self_loop = {
        (0, friend): count + 1
        for (user, friend), count in exact.items()
        if user == 0 and count
    }
    assert counts == {**exact, **with_self_loop, (0, 0): 0, (0, 500): None}
    assert metrics["rows"] < 6 * 15 * USERS


def measure_among_many_hubs(workbench):
    """Compute pair distances in a sparse random graph with 70 hubs, an attached chain and a disconnected triangle."""
    session = workbench.spark.newSession()
    rng = random.Random(0)
    session.conf.set(settings.HUB_SIZE.key, 12)
    links = [
        (hub, friend)
        for hub in range(1_000, 1_070)
        for friend in rng.sample(range(600), 13)
    ]
    links += [tuple(rng.sample(range(600), 2)) for _ in range(900)]
    links += [
        *itertools.pairwise([0, *range(600, 606), 1]),
        *itertools.combinations(range(606, 609), 2),
    ]
    graph = brute_force.build_graph(links)
    sources = [*rng.sample(sorted(graph), 5), 602, 607, 1_069]
    requests = [
        (request_id, *pair)
        for request_id, pair in enumerate(itertools.product(sources, graph))
    ]
    exact = {source: brute_force.bfs_distances(graph, source) for source in sources}
    network = Network.of(session.createDataFrame(links, schemas.FRIEND_LINKS))
    with scratch_scope() as tables:
        actual = collect_by_key(
            requested_pair_distance(
                network, session.createDataFrame(requests, schemas.PAIR_REQUESTS)
            )
        )
        iterations = sum("moving" in table.metrics for table in tables)
        return (
            actual,
            {request_id: exact[a].get(b) for request_id, a, b in requests},
            iterations,
        )


@computed(measure_among_many_hubs)
def test_distance_search_shares_iterations_across_hubs(outcome):
    actual, expected, iterations = outcome
    assert actual == expected
    assert iterations < 25


def rank_many_users(workbench):
    session = large_data_session(workbench)
    samples = session.range(MIN_KEPT_ROWS).selectExpr(
        "id AS user_id", "explode(sequence(1, 3)) AS pick"
    )
    links = materialize(
        samples.selectExpr(
            "user_id", f"pmod(xxhash64(user_id, pick), {MIN_KEPT_ROWS}) AS friend_id"
        )
    )
    with scratch_scope() as tables, measured(session) as metrics:
        scores = collect_by_key(user_pagerank(links))
        iterations = sum("error" in table.metrics for table in tables)
    return rows(links), scores, metrics["bytes"] / iterations / MIN_KEPT_ROWS


@computed(rank_many_users)
def test_pagerank_iteration_does_not_shuffle_or_rewrite_earlier_results(outcome):
    links, scores, bytes_per_iteration_per_user = outcome
    users, friends = np.array([link for link in set(links) if link[0] != link[1]]).T
    exact = np.ones(MIN_KEPT_ROWS)
    for _ in range(200):
        exact = 1 + 0.85 * np.bincount(
            friends, (exact / np.bincount(users))[users], MIN_KEPT_ROWS
        )
    assert scores == pytest.approx(dict(enumerate(exact / exact.sum())), rel=0.001)
    assert bytes_per_iteration_per_user < 120


def sweep_a_random_network(workbench):
    session = large_data_session(workbench)
    endpoints = [
        f"pmod(xxhash64(id, '{column}'), {10 * USERS}) AS {column}"
        for column in ("user_id", "friend_id")
    ]
    level = communities._Level.of_users(
        Network.of(session.range(100 * USERS).selectExpr(*endpoints))
    )
    with scratch_scope() as tables, measured(session) as metrics:
        level.improve(level.nodes.selectExpr("*", "node AS group"), 0.05, 0)
        sweeps = sum("regret" in table.metrics for table in tables)
    return sweeps, metrics["bytes"] / sweeps / level.edge_count


@computed(sweep_a_random_network)
def test_modularity_sweep_messages_omit_sender_ids_and_degrees(outcome):
    sweeps, bytes_per_sweep_per_edge = outcome
    assert sweeps > 1 and bytes_per_sweep_per_edge < 19


def recommend_to_long_ids(workbench):
    """Return the recommendations, the same with all reviewers and businesses as hot keys, and I/O bytes per review."""
    session = large_data_session(workbench)
    author = f"sha2(string(id % {USERS}), 512) AS user_id"
    business = "string(pmod(xxhash64(id), 60)) AS business_id"
    reviews = materialize(
        session.range(REVIEWS).selectExpr(
            author, business, "double(1 + id % 5) AS stars"
        )
    )
    with measured(session) as metrics:
        recommendations = collect_by_key(
            recommend_businesses(reviews, k=2, neighbours=3), 2
        )
    session.conf.set(settings.HOT_KEY_ROWS.key, 4)
    return (
        recommendations,
        collect_by_key(recommend_businesses(reviews, k=2, neighbours=3), 2),
        metrics["bytes"] / REVIEWS,
    )


@computed(recommend_to_long_ids)
def test_recommendation_candidates_are_shuffled_without_reviewer_ids(outcome):
    recommendations, hot_key_recommendations, bytes_per_review = outcome
    assert (
        recommendations == hot_key_recommendations and len(recommendations) == 2 * USERS
    )
    assert bytes_per_review < 450


def embed_a_ring(workbench):
    """Return the links, embeddings after zero and three steps, and I/O bytes per step per user. All users link to 0."""
    session = large_data_session(workbench)
    session.conf.set(settings.HOT_KEY_ROWS.key, 500)
    network = Network.of(
        build_ring_links(session, 10).union(session.range(USERS).selectExpr("id", "0L"))
    )
    with measured(session) as metrics:
        vectors = collect_by_key(compute_user_embeddings(network, steps=3))
    return (
        rows(network.links),
        collect_by_key(compute_user_embeddings(network, steps=0)),
        vectors,
        metrics["bytes"] / 3 / USERS,
    )


@computed(embed_a_ring)
def test_embedding_is_shuffled_once_per_block_of_friends(outcome):
    links, initial_vectors, vectors, bytes_per_step_per_user = outcome
    adjacency = np.eye(USERS)
    exact = np.array([initial_vectors[user] for user in range(USERS)])
    adjacency[tuple(np.array(links).T)] = 1
    for _ in range(3):
        exact = adjacency @ (exact / np.sqrt(adjacency.sum(axis=1, keepdims=True) - 1))
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert len(vectors) == USERS and np.allclose(
        [vectors[user] for user in range(USERS)], exact, atol=1e-5
    )
    assert bytes_per_step_per_user < 1_200


def compare_businesses_with_one_audience(workbench):
    """Find co-reviewed businesses when three users reviewed all 200 businesses and a fourth only the last two."""
    session = large_data_session(workbench)
    ids = session.range(800).filter("id < 600 OR id >= 798")
    reviews = materialize(
        ids.selectExpr(
            "string(id div 200) AS user_id", "string(100 + id % 200) AS business_id"
        )
    )
    with measured(session) as metrics:
        return collect_by_key(find_co_reviewed_businesses(reviews, k=2), 2), metrics


@computed(compare_businesses_with_one_audience)
def test_businesses_outside_top_k_are_pruned_before_shuffle(outcome):
    actual, metrics = outcome
    expected = {}
    for business in map(str, range(100, 298)):
        first, second, *_ = [
            other for other in ("100", "101", "102") if other != business
        ]
        expected |= {(business, first): (0, 3, 1.0), (business, second): (1, 3, 1.0)}
    for business, other in itertools.permutations(("298", "299")):
        expected |= {(business, other): (0, 4, 1.0), (business, "100"): (1, 3, 0.75)}
    assert actual == expected
    assert metrics["rows"] < 200 * 199 / 4
