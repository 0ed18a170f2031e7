"""Evaluate how well fingerprints separate edited from unrelated texts, using the next document as the unrelated one."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    from_json,
    get,
    lead,
    length,
    lit,
    pmod,
    sha2,
    when,
    xxhash64,
)

from kithstar.llm.fingerprints import OrderMinHash
from kithstar.llm.tasks import shuffle_partitions

# Sort by doc_id descending, nulls last, and break ties by a hash of the text.
SORT_KEY_SQL = "struct(doc_id IS NULL AS unnamed, ~coalesce(bigint(doc_id), 0) AS descending, xxhash64(text) AS tie)"


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, next_text``, wrapping around from the last document to the first.

    Rows are range-partitioned on sampled sort keys. Each boundary row is also copied to the end of the previous range
    (``guest = 1``), so the texts are shuffled only once and each task needs only its own range. Null texts are treated
    as empty. Rows are not deduplicated: a duplicate row is followed by its copy, and a single-row input by itself.
    """
    keyed_df = docs.selectExpr(
        "doc_id", "coalesce(string(text), '') AS text"
    ).withColumn("place", expr(SORT_KEY_SQL))
    keys_df = keyed_df.select("place").distinct()
    sample_df = keys_df.orderBy(xxhash64("place")).limit(
        8 * shuffle_partitions(docs.sparkSession)
    )
    starts = sorted(
        {
            tuple(row.place)
            for row in sample_df.union(keys_df.orderBy("place").limit(1)).collect()
        }
    )
    bounds = from_json(
        lit(
            json.dumps(
                [
                    dict(zip(("unnamed", "descending", "tie"), start, strict=True))
                    for start in starts
                ]
            )
        ),
        "array<struct<unnamed: boolean, descending: long, tie: long>>",
    )

    def binary_search_step(index, step):
        return when(get(bounds, index + step) <= col("place"), index + step).otherwise(
            index
        )

    steps = lit([1 << power for power in reversed(range(len(starts).bit_length() + 1))])
    bucketed_df = keyed_df.withColumn(
        "home", aggregate(steps, lit(0), binary_search_step)
    )
    is_start = get(bounds, "home") == col("place")
    exploded_df = bucketed_df.select(
        "*", explode(when(is_start, lit([0, 1])).otherwise(lit([0]))).alias("guest")
    )
    ranged_df = exploded_df.withColumn(
        "range", pmod(col("home") - col("guest"), lit(max(1, len(starts))))
    )
    next_text = lead("text").over(Window.partitionBy("range").orderBy("guest", "place"))
    return (
        ranged_df.withColumn("next_text", next_text)
        .filter("guest = 0")
        .select("doc_id", "text", "next_text")
    )


def compare_fingerprints(
    texts: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Fingerprint rows of ``doc_id, text, edited, next_text`` and score the similarity of ``text`` to the other two.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``. Null texts are
    treated as empty, and each row is compared independently.
    """
    filled_df = texts.selectExpr(
        "doc_id",
        *[
            f"coalesce({name}, '') AS {name}"
            for name in ("text", "edited", "next_text")
        ],
    )
    fingerprints_df = filled_df.withColumn(
        "found", sketch.fingerprints("text", "edited", "next_text")
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        col("found")[0].alias("fingerprint"),
        col("found")[1].alias("edited_fingerprint"),
        col("found")[2].alias("next_fingerprint"),
    )
    return fingerprints_df.select(
        *fingerprints_df.columns[:-1],
        sketch.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        sketch.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
