"""Synthetic text data for the tests."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Null and blank texts, a null ID, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "no id"),
    (9004, "twice"),
    (9004, "twice"),
    (9005, "é"),
    (9005, "𝒳 42"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
score spans leaks size shard group digest host wrapper toxic masked token_ids row others _draw a.b
rank item term count value part piece length offset sequence_id position
""".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def perturb_text(rng: Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word deletions, substitutions or insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            ([], [generate_text(rng, 1)], [words[pos], generate_text(rng, 1)])
        )
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Build a two-partition DataFrame with extra columns to test name collisions. IDs are integers, the rest strings."""
    names = columns.split()
    df = spark.createDataFrame(_arrow_table(rows, names))
    return df.coalesce(2).select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in names
        ],
    )


def write_data_folder(folder: Path, **tables: tuple[str, list[tuple]]) -> str:
    """Write each ``name=(columns, rows)`` as Parquet, with the same columns as :func:`table`, and return the folder."""
    for name, (columns, rows) in tables.items():
        arrow_table = _arrow_table(rows, columns.split())
        for extra_column in set(CONFLICTING_COLUMN_NAMES) - set(
            arrow_table.column_names
        ):
            arrow_table = arrow_table.append_column(
                extra_column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_duckdb_query(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def _arrow_table(rows: list[tuple], names: list[str]) -> pa.Table:
    schema = pa.schema(
        (name, pa.int64() if name.endswith("_id") else pa.string()) for name in names
    )
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], schema
    )
