"""Parse split adjacency list lines: each piece is parsed in its own partition, then the whole line is validated.

Only the first piece of a line contains the user id, and one invalid id in any piece invalidates the whole line. A
small aggregation over per-piece statistics derives each line's user id and rejection reason, which are then joined
back to the pieces.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kithstar.operators.skew import HotKeys
from kithstar.settings import BROADCAST_ROWS
from kithstar.sources.layouts import ADJACENCY, BAD_ID, FIELD_COUNT
from kithstar.sources.scratch import snapshot


def parse_pieces(pieces: DataFrame) -> DataFrame:
    """Parse lines and pieces, using a placeholder user id for continuation pieces. Pieces keep their raw text."""
    lines = pieces.withColumns(
        {
            "_text": expr("if(piece IS NULL, NULL, line)"),
            "line": expr(r"if(piece > 0, concat('0\t', line), line)"),
        }
    )
    return (
        ADJACENCY.parse(lines)
        .withColumn("line", coalesce("_text", "line"))
        .drop("_text")
    )


def resolve_piece_metadata(numbered_lines: DataFrame) -> DataFrame:
    """Assign each saved piece the ``user_id`` and ``reason`` that its ``line_no`` would have if parsed unsplit.

    Split points fall between two items, so only the last piece can have trailing delimiters, and a line is valid if
    all of its pieces are.
    """
    pieces = numbered_lines.filter("piece IS NOT NULL")
    trimmed = r"trim(TRAILING '\t' FROM line)"
    inner_tab_count = (
        rf"sum(octet_length({trimmed}) - octet_length(replace({trimmed}, '\t')))"
    )
    reason = f"CASE WHEN {inner_tab_count} <> 1 THEN '{FIELD_COUNT}' WHEN count(reason) > 0 THEN '{BAD_ID}' END"
    line_metadata = snapshot(
        pieces.groupBy("line_no").agg(
            expr("max(if(piece = 0, user_id, NULL)) AS user_id"),
            expr(f"{reason} AS reason"),
            expr("sum(octet_length(line)) div 8 AS ids"),
        )
    )
    if not line_metadata.rows:
        return numbered_lines
    # A piece is much larger than a typical row, so detect hot keys by each line's estimated id count.
    can_broadcast = line_metadata.rows <= BROADCAST_ROWS.get(
        numbered_lines.sparkSession
    )
    hot_keys = (
        HotKeys()
        if can_broadcast
        else HotKeys.from_counts(line_metadata.frame.select("line_no", "ids"))
    )
    resolved_pieces = hot_keys.join(
        pieces.drop("user_id", "reason"),
        line_metadata.frame.drop("ids"),
        "line_no",
        other_rows=line_metadata.rows,
    )
    return numbered_lines.filter("piece IS NULL").unionByName(resolved_pieces)
