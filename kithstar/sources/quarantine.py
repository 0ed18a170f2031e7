"""Quarantine for rejected input records, stored as Parquet and partitioned by source."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithstar.sources.tables import write_table


def get_quarantine_path(output_path: str) -> str:
    """Return the quarantine folder for the job that writes to ``output_path``."""
    return f"{output_path.rstrip('/')}.rejected"


def set_aside(rows: DataFrame, quarantine: str, source: str) -> DataFrame:
    """Write rejected rows to a new ``load`` partition of the quarantine and return the written table."""
    load_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return write_table(rows, f"{quarantine}/source={source}/load={load_id}")


def read_rejected_pieces(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read quarantined ``source, load, line_no, reason, piece, line``. Only very long friend lists have piece > 0."""
    schema = "line_no BIGINT, reason STRING, piece BIGINT, line STRING, source STRING"
    rejects = spark.read.schema(schema).parquet(quarantine)
    load_expr = "regexp_extract(_metadata.file_path, '/load=([^/]*)/[^/]*$') AS load"
    return rejects.selectExpr(
        "source", load_expr, "line_no", "reason", "coalesce(piece, 0) AS piece", "line"
    )


def read_rejected_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the ``source, line_no, reason, line`` rows quarantined by a validation or job, reassembling split lines."""
    return reassemble_lines(read_rejected_pieces(spark, quarantine)).drop("load")


def reassemble_lines(pieces: DataFrame) -> DataFrame:
    """Rebuild each ``line`` by concatenating its rows in ``piece`` order, grouping by all other columns."""
    concat_expr = "concat_ws(',', sort_array(collect_list(struct(piece, line))).line)"
    grouped = pieces.groupBy(pieces.drop("piece", "line").columns)
    return grouped.agg(expr(f"if(count(line) > 0, {concat_expr}, NULL) AS line"))
