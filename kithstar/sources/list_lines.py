"""Write each list as one line of text, including lists too large to fit in a single column value.

Spark's text writer adds a newline after every row, so it only handles the short lists. The pages of a long list are
formatted in parallel, then streamed in order through one task that appends them to a file without accumulating them.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from kithstar.functions.text import comma_list, join_fields
from kithstar.operators.paged_lists import PagedLists
from kithstar.session import pickle_module_by_value
from kithstar.sources.folders import (
    resolve_hadoop_path,
    qualify_path,
    require_new_outputs,
)
from kithstar.sources.task_files import is_reachable, resolve_arrow_path

WRITE_BUFFER_BYTES = 1 << 20


def write_list_lines(
    lists: PagedLists,
    folder: str,
    render: Callable[[str], Column] = comma_list,
    brackets: tuple[str, str] = ("", ""),
) -> None:
    """Write ``key,key<TAB>item,item,...`` lines to a new folder, in no particular order.

    ``render`` formats the named array column as comma-separated text, and ``brackets`` enclose each list. The folder
    is committed last, and retried or failed tasks leave no duplicate or partial output.
    """
    spark, (opening, closing) = lists.short.sparkSession, brackets
    require_new_outputs(spark, folder)
    prefix = concat(join_fields(",", *lists.keys), lit(f"\t{opening}"))
    target = qualify_path(spark, folder)
    if lists.pages is not None and is_reachable(target):
        _stream_pages(
            lists.pages.select(
                prefix.alias("head"), "page", render("items").alias("text")
            ),
            closing,
            target,
        )
        remaining_df, mode = lists.short, "append"
    else:
        remaining_df = lists.whole("items")
        mode = "errorifexists"
    remaining_df.select(concat(prefix, render("items"), lit(closing))).write.mode(
        mode
    ).text(folder)


def _stream_pages(pages: DataFrame, closing: str, folder: str) -> None:
    """Write pages to one hidden staging file per task attempt, then move successful attempts' files to ``folder``."""
    spark = pages.sparkSession
    staging = f"{folder}/_pages-{uuid.uuid4().hex}"
    suffix = f"{closing}\n".encode()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (prefix.as_py(), text.as_buffer())
            for batch in batches
            for prefix, text in zip(*batch.columns, strict=True)
        )
        if (first_row := next(rows, None)) is None:
            return
        name = f"part-long-{uuid.uuid4().hex}.txt"
        arrow_fs, arrow_path = resolve_arrow_path(f"{staging}/{name}")
        with arrow_fs.open_output_stream(
            arrow_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
        ) as file:
            for prefix, line_pages in itertools.groupby(
                itertools.chain([first_row], rows), itemgetter(0)
            ):
                for page_index, (_, text) in enumerate(line_pages):
                    file.write(b"," if page_index else prefix)
                    file.write(text)
                file.write(suffix)
        yield pa.record_batch({"name": [name]})

    sorted_df = (
        pages.repartition("head")
        .sortWithinPartitions("head", "page")
        .selectExpr("binary(head)", "binary(text)")
    )
    fs, staging_path = resolve_hadoop_path(spark, staging)
    fs.mkdirs(staging_path)
    try:
        # Safe to collect: there is at most one file name per shuffle partition.
        for (name,) in sorted_df.mapInArrow(write_partition, "name string").collect():
            if not fs.rename(
                resolve_hadoop_path(spark, f"{staging}/{name}")[1],
                resolve_hadoop_path(spark, f"{folder}/{name}")[1],
            ):
                raise OSError(f"could not move {name} into {folder}")
    finally:
        fs.delete(staging_path, True)


pickle_module_by_value(__name__)
