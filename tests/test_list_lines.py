"""Test writing lists of arbitrary length as single text lines."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, raise_error, spark_partition_id, when

from kithstar import settings
from kithstar.operators.paged_lists import PagedLists
from kithstar.sources import list_lines
from kithstar.sources.list_lines import write_list_lines
from tests.support import collect_by_key, rows, read_output_lines
from tests.test_report_jobs import QUERY_FAILURE

PAGE = 50
LISTS = {
    (1, 0): [],
    (1, 1): [-3, 2, 10],
    (1, 2): list(range(PAGE)),
    (1, 20): list(range(PAGE + 1)),
    (7, 7): list(range(-9, 3_000)),
}
LINES = sorted(
    f"{a},{b}\t[{','.join(map(str, items))}]" for (a, b), items in LISTS.items()
)


@pytest.fixture(scope="module")
def lists(spark):
    session, chunks = spark.newSession(), []
    session.conf.set(settings.PAGE_ITEMS.key, PAGE)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    for key, items in LISTS.items():
        shuffled = random.Random(0).sample(items, len(items))
        chunks += [
            (*key, shuffled[start : start + 20])
            for start in range(0, len(items) + 21, 20)
        ]
    return PagedLists.of(
        session.createDataFrame(chunks, "a BIGINT, b BIGINT, items ARRAY<BIGINT>")
    )


def test_pages_respect_size_limit_and_span_multiple_partitions(lists):
    assert collect_by_key(lists.short, 2) == {
        key: items for key, items in LISTS.items() if len(items) <= PAGE
    }
    pages = rows(lists.pages.select(F.size("items"), spark_partition_id()))
    assert (
        all(0 < size <= PAGE for size, _ in pages)
        and len({partition for _, partition in pages}) > 4
    )
    assert collect_by_key(lists.whole("all"), 2) == LISTS


def test_streamed_pages_match_unpaged_output(lists, tmp_path):
    output_dir = tmp_path / "an output"
    write_list_lines(lists, str(output_dir), brackets=("[", "]"))
    assert sorted(read_output_lines(output_dir)) == LINES
    assert (
        sum(
            len(part.read_text().splitlines())
            for part in output_dir.glob("part-long-*")
        )
        == 2
    )
    assert [path.name for path in output_dir.glob("_*")] == ["_SUCCESS"]
    with pytest.raises(FileExistsError):
        write_list_lines(lists, str(output_dir))


def test_falls_back_to_spark_writer_when_pyarrow_cannot_access_path(
    lists, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        list_lines, "is_reachable", lambda path: str(tmp_path) not in path
    )
    write_list_lines(lists, str(tmp_path / "out"), brackets=("[", "]"))
    assert sorted(read_output_lines(tmp_path / "out")) == LINES and not list(
        tmp_path.glob("out/part-long-*")
    )


def test_failed_long_list_write_leaves_no_partial_output(lists, tmp_path):
    def render(items: str):
        return when(
            array_contains(items, 2_500), raise_error("broken on purpose")
        ).otherwise("x")

    with pytest.raises(QUERY_FAILURE, match="broken on purpose"):
        write_list_lines(lists, str(tmp_path / "out"), render)
    assert list(Path(tmp_path, "out").iterdir()) == []
