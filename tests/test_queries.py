"""Test every built-in query against its DuckDB reference SQL and on empty tables."""

import inspect

import pytest

from kithstar.plans import (
    friends,
    loads,
    merges,
    models,
    network,
    reports,
    reviews,
    streams,
)
from tests.support import Workbench, assert_same_rows, computed, rows

QUERIES = {
    query: getattr(module, f"{name.upper()}_SQL", None)
    for module in (reports, loads, merges, friends, network, reviews, streams, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def make_test_case(query, dataset):
    return pytest.param(
        query,
        dataset,
        id=f"{query.__name__}-{dataset}",
        marks=computed(Workbench.run, query, dataset),
    )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        make_test_case(query, dataset)
        for dataset in ("odd", "small", "empty")
        for query, sql in QUERIES.items()
        if sql
    ],
)
def test_query_matches_reference_sql(workbench, outcome, query, dataset):
    expected = workbench.sql(QUERIES[query], dataset)
    assert outcome.column_names == expected.column_names
    assert_same_rows(rows(outcome), rows(expected))
    assert (
        dataset != "odd" or outcome.num_rows
    ), "the odd tables should give every query something to find"


@pytest.mark.parametrize(
    ("query", "dataset"),
    [make_test_case(query, "empty") for query, sql in QUERIES.items() if not sql],
)
def test_query_without_sql_accepts_empty_tables(outcome, query, dataset):
    assert rows(outcome) == (
        [(0, 0, 0, None)] if query is network.approx_triangle_count else []
    )
