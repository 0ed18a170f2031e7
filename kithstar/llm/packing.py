"""Best-fit bin packing of document pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit decreasing can
therefore assign them in bulk, and the plan size depends on the capacity rather than the corpus size. Each piece then
looks up its slot by its rank among pieces of the same length. The result matches packing the whole corpus one piece
at a time, with no loss of packing efficiency at partition boundaries.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from kithstar.llm.pieces import encode_into_pieces
from kithstar.operators.ranking import with_position
from kithstar.operators.skew import size_aware_join
from kithstar.sources.scratch import materialize


class SlotAllocation(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces, starting at rank ``first_rank``, to consecutive sequences.

    Each sequence from ``first_sequence`` onward receives ``each`` pieces, starting at token ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces per length. Sequence ids start at 0."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Runs of consecutive sequences as (free space, first id, count). At most one empty sequence is needed per piece.
    plan = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            free_space, first_id, n_sequences = runs.pop(bisect_left(runs, (length,)))
            # The best-fit sequence remains the best fit as long as it can hold another piece of this length.
            per_sequence = min(free_space // length, n_pieces - n_placed)
            n_used = min(n_sequences, (n_pieces - n_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    n_placed,
                    n_used * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            n_placed += n_used * per_sequence
            if n_used < n_sequences:
                insort(runs, (free_space, first_id + n_used, n_sequences - n_used))
            if free_space > per_sequence * length:
                insort(runs, (free_space - per_sequence * length, first_id, n_used))
    return plan


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``, replacing columns of those names.

    Pieces of equal length are ranked by ``doc_id`` (nulls first) and ``piece``, so the result is independent of input
    partitioning; duplicate rows each get their own slot. Ranks come from a range-partitioned sort, which avoids skew
    even when most pieces have the same length. The rows are materialized and sorted, so join wide columns afterwards.
    """
    payload_df = pieces.drop("sequence_id", "offset")
    keyed_df = payload_df.selectExpr(
        "bigint(length) AS length", "doc_id", "piece", "struct(*) AS carried"
    )
    materialized_df = materialize(
        keyed_df.withColumn("copy", monotonically_increasing_id())
    )
    # There are at most `capacity` valid lengths, so one extra row is enough to detect an invalid one.
    histogram = dict(
        materialized_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    plan = plan_slots(histogram, capacity)
    n_longer, running_total = {}, 0
    for length in sorted(histogram, reverse=True):
        n_longer[length], running_total = (
            running_total,
            running_total + histogram[length],
        )
    schema = pa.schema(
        (name, pa.int64()) for name in (*SlotAllocation._fields, "longer")
    )
    plan_table = pa.Table.from_pylist(
        [{**slots._asdict(), "longer": n_longer[slots.length]} for slots in plan],
        schema,
    )
    ranked_df = with_position(
        materialized_df, [desc("length"), "doc_id", "piece", "copy"]
    )
    return (
        size_aware_join(
            ranked_df,
            pieces.sparkSession.createDataFrame(plan_table),
            "length",
            "inner",
            len(plan),
        )
        .withColumn("slot", expr("position - longer - first_rank"))
        .filter("slot >= 0 AND slot < pieces")
        .selectExpr(
            "carried.*",
            "first_sequence + slot div each AS sequence_id",
            "offset + slot % each * length AS offset",
        )
    )


def pack_sequences(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents with ``encode_into_pieces`` and pack them into unpadded sequences.

    Returns ``sequence_id, length, token_ids, pieces``. ``pieces`` lists ``offset, length, doc_id, piece`` in offset
    order, for building attention masks.
    """
    encoded_df = encode_into_pieces(docs, tokenizer_file, capacity, end_id)
    pieces_df = materialize(encoded_df.withColumn("row", monotonically_increasing_id()))
    assigned_df = assign_pieces_to_sequences(
        pieces_df.drop("token_ids"), capacity
    ).join(pieces_df.select("row", "token_ids"), "row")
    return assigned_df.groupBy("sequence_id").agg(
        expr("sum(length) AS length"),
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
        expr(
            "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS pieces"
        ),
    )
