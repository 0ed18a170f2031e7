"""Tests for line parsing, line numbering and column functions."""

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import desc, size

from kithstar.functions.dates import age_on
from kithstar.functions.listings import address_key, address_state, category_names
from kithstar.sources import layouts
from kithstar.sources.delivery import TextLoader
from kithstar.sources.lines import read_key_values, scan_lines, write_key_values
from tests.support import collect_by_key, rows, write_text, read_output_lines

# Synthetic lines, many deliberately malformed, mapped to their expected typed fields or rejection reason.
LINES = {
    layouts.ADJACENCY: {
        "1\t2,3,": (1, [2, 3]),
        " -1 \t+2, 3\t\t": (-1, [2, 3]),
        f"{2**63 - 1}\t007": (2**63 - 1, [7]),
        "": "field_count",
        "6\t": "field_count",
        "1\t2\t3": "field_count",
        "\t2": "bad_id",
        "1\t,": "bad_id",
        "1\t2,,3": "bad_id",
        "1\t2.0": "bad_id",
        f"1\t{2**63}": "bad_id",
    },
    layouts.PROFILES: {
        '1,"A, b ,,,,,,,02/29/2000,,': (
            1,
            '"A',
            " b ",
            "",
            "",
            "",
            "",
            "",
            "",
            date(2000, 2, 29),
        ),
        "1,,,,,,,,,": "field_count",
        "1,,,,,,,,,1/1/1990,x": "field_count",
        "x,,,,,,,,,never": "bad_id",
        "1,,,,,,,,,2/29/1900": "bad_date",
        "1,,,,,,,,,1/1/90": "bad_date",
        "1,,,,,,,,,1990-01-01": "bad_date",
    },
    layouts.BUSINESSES: {
        "a:::b::c::d": ("a", ":b", "c"),
        "a::b:::": ("a", "b", ":"),
        "a::b::::": "field_count",
    },
    layouts.REVIEWS: {
        "::::b:: -4 ": ("", "", "b", -4.0),
        "r::u::b::NaN": "bad_stars",
        "r::u::b::::x": "bad_stars",
    },
    layouts.REVIEWERS: {"u::::x": ("u", ""), "u::": "field_count"},
}


def apply_column_function(spark, inputs, data_type, column_fn):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return collect_by_key(df.select("value", column_fn("value").alias("result")))


@pytest.mark.parametrize("layout", LINES, ids=lambda layout: layout.source)
def test_lines_are_parsed_or_rejected(spark, layout):
    lines_df = spark.createDataFrame(
        [(line, line) for line in LINES[layout]], "original STRING, line STRING"
    )
    parsed = collect_by_key(layout.parse(lines_df))
    assert {
        line: reason or tuple(fields) for line, (_, *fields, reason) in parsed.items()
    } == LINES[layout]


def test_parses_very_long_friend_list(spark):
    line_df = spark.range(1).selectExpr(
        r"concat('0\t', array_join(sequence(1, 300000), ',')) AS line"
    )
    assert rows(layouts.ADJACENCY.parse(line_df).select(size("friends"), "reason")) == [
        (300_000, None)
    ]


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(600)]
    write_text(tmp_path / "a.txt", *lines[:50])
    write_text(tmp_path / "b.txt", *lines[50:590])
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[590:]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    numbered_df = scan_lines(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert sorted(rows(numbered_df)) == list(enumerate(lines, start=1))


def test_profile_deduplication_keeps_last_valid_line_across_files(spark, tmp_path):
    write_text(tmp_path / "1.txt", *["1,First,,,,,,,,1/1/1990"] * 3)
    write_text(
        tmp_path / "2.txt", "1,Second,,,,,,,,1/1/1990", "1,Damaged,,,,,,,,2/30/1990"
    )
    assert rows(TextLoader(spark).profiles(str(tmp_path)).select("first_name")) == [
        ("Second",)
    ]


def test_key_values_round_trip_in_order_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    pairs_df = session.range(100).selectExpr(
        "id", r"""if(id = 0, NULL, '"a\tb') AS text"""
    )
    write_key_values(pairs_df.orderBy(desc("id")), "id", "text", str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [
        *[f'{number}\t"a\tb' for number in range(99, 0, -1)],
        "0\t",
    ]
    assert collect_by_key(read_key_values(spark, str(tmp_path / "out"))) == {
        str(n): '"a\tb' if n else "" for n in range(100)
    }


def test_age_counts_completed_years(spark):
    expected = {
        date(1990, 2, 28): 29,
        date(1990, 3, 1): 28,
        date(2000, 2, 29): 18,
        date(2019, 6, 1): -1,
        None: None,
    }
    assert (
        apply_column_function(
            spark,
            expected,
            "DATE",
            lambda birth_date: age_on(birth_date, date(2019, 2, 28)),
        )
        == expected
    )
    assert rows(
        spark.sql("SELECT add_months(current_date(), -30) AS born").select(
            age_on("born")
        )
    ) == [(2,)]


def test_address_state_requires_exact_state_and_zip_suffix(spark):
    expected = {
        "1 Oak, NY 01200": "NY",
        "1 Oak, NY 01200\n": None,
        "1 Oak, ny 01200": None,
        "1 Oak, NY 0120": None,
    }
    assert apply_column_function(spark, expected, "STRING", address_state) == expected


def test_address_key_normalizes_ascii_only(spark):
    expected = {"1 ÉLM St., N_Y": "1Élmstny", "-- ": None, None: None}
    assert apply_column_function(spark, expected, "STRING", address_key) == expected


def test_categories_are_split_only_between_names(spark):
    expected = {
        "List(Maps, Maps, Charts & Globes, Maps)": ["Maps", "Maps, Charts & Globes"],
        "List(Stews (Regional), , Charts & Globes)": [
            "Stews (Regional)",
            "Charts & Globes",
        ],
        "List()": [],
        "List(Bars": [],
    }
    assert apply_column_function(spark, expected, "STRING", category_names) == expected
