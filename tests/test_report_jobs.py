"""End-to-end tests for the text-to-text batch jobs, using a delivery small enough to verify by hand."""

import re
import threading
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from kithstar import cli
from kithstar.jobs import friend_reports, loads, review_reports
from kithstar.jobs.all_reports import run_all_reports
from kithstar.sources.delivery import BadLinesError
from kithstar.sources.quarantine import read_rejected_lines
from kithstar.sources.scratch import scratch_scope
from kithstar.sources.tables import DeliveryPaths
from tests import odd_tables
from tests.support import collect_by_key, rows, write_text, read_output_lines

AS_OF = date(2019, 2, 28)
QUERY_FAILURE = (PySparkException, Py4JJavaError)

# All people and businesses here are fictional.
ADJACENCY = [
    "1\t2,3,4,10",
    "2\t1,3,10",
    "3\t1,2,4",
    "4\t1,3,5",
    "5\t4",
    "6\t",
    "10\t1,2",
]
PROFILES = [
    "1,Ada,Ames,1 Oak St,Austin,Texas,x,x,x,2/28/1990",
    "2,Ben,Bell,2 Elm St,Boston,Massachusetts,x,x,x,3/1/1990",
    "3,Cy,Cole,3 Ash St,Chicago,Illinois,x,x,x,2/29/2000",
    "5,Old,Row,0 Gone St,Nowhere,Ohio,x,x,x,1/1/1900",
    "4,Dee,Dunn,4 Fir St,Denver,Colorado,x,x,x,12/31/1950",
    "5,Eli,Eads,5 Yew St,Eugene,Oregon,x,x,x,01/05/1980",
    "6,Fay,Ford,6 Bay St,Fargo,North Dakota,x,x,x,7/4/1976",
    "7,Short,Row",
    "10,Zoë,Zane,10 Gum St,Troy,New York,x,x,x,2/27/1960",
]
BUSINESSES = [
    "b1::1 College AveIthaca, NY 14850::List(Colleges & Universities, Education)",
    "b1::1 College AveIthaca, NY 14850::List(Colleges & Universities, Education)",
    "b2::2 Main StTroy, NY 12180::List()",
    "b3::3 Elm StAustin, TX 78705::List(Education, Colleges & Universities)",
    "b4::4 Bay RdSUNNYVALE, CA 94086::List(Maps, Charts & Globes, Shopping)",
    'b5::"Old" MillAlbany, GA 31701::List(colleges & universities)',
    "b6::6 Park PlLatham, NY 12110::List(Bars)",
]
REVIEWS = [
    "r1::u1::b1::5.0",
    "r2::u2::b1::4.0",
    "r3::u9::b1::1.0",
    "r4::u1::b2::1.0",
    "r5::u2::b3::3.0",
    "r6::u3::b4::1.0",
    "r7::u3::b5::2.0",
    "r8::u1::b9::1.0",
]
REVIEWERS = ["u1::Inés R.::ignored", "u2::Lee, S.", "u3::sam c."]

PAIR_COUNTS = [
    "1,2\t2",
    "1,3\t2",
    "1,4\t1",
    "1,10\t1",
    "2,3\t1",
    "2,10\t1",
    "3,4\t1",
    "4,5\t0",
]
AGE_RANKING = ["5\t68", "1\t43", "3\t41", "2\t35", "4\t28", "10\t28"]
UNORDERED_REPORTS = {
    "mutual_friend_lists": [
        "1,2\t3,10",
        "1,3\t2,4",
        "1,4\t3",
        "1,10\t2",
        "2,3\t1",
        "2,10\t1",
        "3,4\t1",
        "4,5\t",
    ],
    "mutual_friend_counts": PAIR_COUNTS,
    "category_reviewer_ratings": [
        "u2\tLee, S.\t3.0",
        *["u1\tInés R.\t5.0", "u2\tLee, S.\t4.0"] * 2,
    ],
}
RANKED_REPORTS = {
    "top_mutual_pairs": PAIR_COUNTS,
    "pair_mutual_friend_states": ["1,2\t[Cy:Illinois,Zoë:New York]"],
    "top_pairs_with_profiles": [
        "2\tAda\tAustin\t29\tBen\tBoston\t28",
        "2\tAda\tAustin\t29\tCy\tChicago\t18",
        "1\tAda\tAustin\t29\tDee\tDenver\t68",
        "1\tAda\tAustin\t29\tZoë\tTroy\t59",
        "1\tBen\tBoston\t28\tCy\tChicago\t18",
        "1\tBen\tBoston\t28\tZoë\tTroy\t59",
        "1\tCy\tChicago\t18\tDee\tDenver\t68",
        "0\tDee\tDenver\t68\tEli\tEugene\t39",
    ],
    "top_avg_friend_age": [
        "Eli,Eads,5 Yew St,Eugene,Oregon\t68",
        "Ada,Ames,1 Oak St,Austin,Texas\t43",
        "Cy,Cole,3 Ash St,Chicago,Illinois\t41",
        "Ben,Bell,2 Elm St,Boston,Massachusetts\t35",
        "Dee,Dunn,4 Fir St,Denver,Colorado\t28",
        "Zoë,Zane,10 Gum St,Troy,New York\t28",
    ],
    "lowest_rated_businesses": [
        "b2\t2 Main StTroy, NY 12180\tList()\t1.0",
        "b4\t4 Bay RdSUNNYVALE, CA 94086\tList(Maps, Charts & Globes, Shopping)\t1.0",
        "b1\t1 College AveIthaca, NY 14850\tList(Colleges & Universities, Education)\t3.3333333",
    ],
}
JOBS = {
    "mutual_friend_lists": lambda spark, paths, out: friend_reports.mutual_friend_lists(
        spark, paths.adjacency, out
    ),
    "mutual_friend_counts": lambda spark, paths, out: friend_reports.mutual_friend_counts(
        spark, paths.adjacency, out
    ),
    "top_mutual_pairs": lambda spark, paths, out: friend_reports.top_mutual_pairs(
        spark, paths.adjacency, f"{out}-1", out
    ),
    "pair_mutual_friend_states": lambda spark, paths, out: friend_reports.pair_mutual_friend_states(
        spark, paths.adjacency, paths.profiles, out, 2, 1
    ),
    "top_pairs_with_profiles": lambda spark, paths, out: friend_reports.top_pairs_with_profiles(
        spark, paths.adjacency, paths.profiles, out, as_of=AS_OF
    ),
    "top_avg_friend_age": lambda spark, paths, out: friend_reports.top_avg_friend_age(
        spark,
        paths.adjacency,
        paths.profiles,
        f"{out}-1",
        f"{out}-2",
        out,
        as_of=AS_OF,
        strict=True,
    ),
    "category_reviewer_ratings": lambda spark, paths, out: review_reports.category_reviewer_ratings(
        spark, paths.businesses, paths.reviews, paths.reviewers, out, strict=True
    ),
    "lowest_rated_businesses": lambda spark, paths, out: review_reports.lowest_rated_businesses(
        spark, paths.businesses, paths.reviews, out
    ),
}
TEXT_INPUTS = {
    "mutual_friend_lists": 1,
    "mutual_friend_counts": 1,
    "top_mutual_pairs": 1,
    "category_reviewer_ratings": 3,
}


@pytest.fixture
def text(tmp_path):
    files = zip(
        DeliveryPaths._fields,
        (ADJACENCY, PROFILES, BUSINESSES, REVIEWS, REVIEWERS),
        strict=True,
    )
    return DeliveryPaths(
        *(write_text(tmp_path / f"{name}.txt", *lines) for name, lines in files)
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def assert_report(name, folder):
    if name in RANKED_REPORTS:
        assert read_output_lines(folder) == RANKED_REPORTS[name]
    else:
        assert sorted(read_output_lines(folder)) == sorted(UNORDERED_REPORTS[name])


def remove_profile_3(paths):
    write_text(
        Path(paths.profiles), *[line for line in PROFILES if not line.startswith("3,")]
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the current thread writes, collects or counts."""
    captured_plans = []
    thread_id = threading.get_ident()

    def spy_on(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            if threading.get_ident() == thread_id:
                captured_plans.append(
                    get_df(self)._jdf.queryExecution().sparkPlan().toString()
                )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("parquet", "text"):
        spy_on(DataFrameWriter, action, lambda writer: writer._df)
    for action in ("collect", "count", "toArrow"):
        spy_on(DataFrame, action, lambda df: df)
    return captured_plans


@pytest.mark.parametrize("name", JOBS)
def test_job_scans_each_input_once_writes_expected_output_and_never_overwrites(
    spark, text, out, plans, name
):
    result_df = JOBS[name](spark, text, out)
    plan_text = "".join(plans)
    assert len(
        re.findall(r"FileScan text \[value#\d+,file_path", plan_text)
    ) == TEXT_INPUTS.get(name, 2)
    assert not any(
        node in plan_text for node in ("CartesianProduct", "NestedLoopJoin", "Python")
    )
    assert result_df.count() == len(read_output_lines(out))
    with pytest.raises(FileExistsError):
        JOBS[name](spark, text, out)
    assert_report(name, out)
    if name == "top_mutual_pairs":
        assert sorted(read_output_lines(f"{out}-1")) == sorted(PAIR_COUNTS)
    if name == "top_avg_friend_age":
        assert sorted(read_output_lines(f"{out}-1")) == sorted(AGE_RANKING)
        assert read_output_lines(f"{out}-2") == AGE_RANKING


def test_pair_report_materializes_only_relevant_rows(spark, text, out):
    write_text(
        Path(text.adjacency),
        *ADJACENCY,
        *[f"{user}\t1,2" for user in range(100, 1_100)],
    )
    write_text(
        Path(text.profiles),
        *[f"{user},A,B,C,D,E,x,x,x,1/1/1990" for user in range(100, 1_100)],
        *PROFILES,
    )
    with scratch_scope() as tables:
        JOBS["pair_mutual_friend_states"](spark, text, out)
    assert_report("pair_mutual_friend_states", out)
    assert max(table.rows for table in tables) < 10
    assert sorted(
        rows(read_rejected_lines(spark, f"{out}.rejected").select("line_no"))
    ) == [(6,), (1_008,)]


def test_resume_fails_on_duplicate_user_in_saved_means(spark, tmp_path, out):
    write_text(tmp_path / "means" / "part-00000", "1\t30", "2\t35", "1\t40")
    (tmp_path / "means" / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="user 1 more than once"):
        friend_reports.resume_friend_age_ranking(
            spark, "gone", "gone", str(tmp_path / "means"), out
        )
    assert not Path(out).exists()


def test_missing_profile_fails_in_strict_mode_and_is_otherwise_skipped(
    spark, text, out
):
    remove_profile_3(text)
    with pytest.raises(QUERY_FAILURE, match="no profile for user 3"):
        JOBS["top_avg_friend_age"](spark, text, out)
    assert not any(
        Path(path).exists() for path in (f"{out}-1/_SUCCESS", f"{out}-2", out)
    )
    assert (
        collect_by_key(
            friend_reports.avg_friend_age(
                spark, text.adjacency, text.profiles, out, as_of=AS_OF
            )
        )[1]
        == 51
    )


def test_malformed_lines_are_quarantined_and_fail_strict_job(spark, tmp_path, out):
    # Includes intentionally malformed lines.
    adjacency_path = write_text(tmp_path / "lists.txt", "1\t2", "6", "1\t2,,3", "2\t1")
    with pytest.raises(BadLinesError, match="1 lines"):
        friend_reports.mutual_friend_lists(spark, adjacency_path, out, strict=True)
    assert not Path(out).exists()
    assert sorted(rows(read_rejected_lines(spark, f"{out}.rejected"))) == [
        ("adjacency_lines", 2, "field_count", "6"),
        ("adjacency_lines", 3, "bad_id", "1\t2,,3"),
    ]
    assert rows(friend_reports.mutual_friend_lists(spark, adjacency_path, out)) == [
        (1, 2, [])
    ]


def test_report_is_not_written_if_quarantine_write_fails(spark, text, out):
    write_text(Path(f"{out}.rejected"), "a file where the folder should be")
    with pytest.raises(QUERY_FAILURE):
        JOBS["mutual_friend_counts"](spark, text, out)
    assert not Path(out).exists()


def test_truncated_reviewer_line_fails_strict_load(spark, tmp_path, out):
    with pytest.raises(BadLinesError):
        loads.load_reviewers(
            spark,
            write_text(tmp_path / "reviewers.txt", "u1::Al", "u2::"),
            out,
            strict=True,
        )


def test_top_saved_pairs_rejects_incomplete_or_corrupt_input(spark, tmp_path, out):
    counts_dir = tmp_path / "counts"
    write_text(counts_dir / "part-00000", "1,2\t9", "3,4\t10")
    with pytest.raises(FileNotFoundError):
        friend_reports.top_saved_pairs(spark, str(counts_dir), out)
    (counts_dir / "_SUCCESS").touch()
    assert rows(friend_reports.top_saved_pairs(spark, str(counts_dir), out, k=1)) == [
        (0, 3, 4, 10)
    ]
    write_text(counts_dir / "part-00001", "5,6\tmany")
    with pytest.raises(QUERY_FAILURE, match="damaged line"):
        friend_reports.top_saved_pairs(spark, str(counts_dir), f"{out}-again")


def test_resume_recomputes_partial_stage_and_reuses_completed_stage(
    spark, text, tmp_path, out
):
    means_dir = str(tmp_path / "means")
    write_text(tmp_path / "means" / "part-00000", "1\t9")
    friend_reports.resume_friend_age_ranking(
        spark, text.adjacency, text.profiles, means_dir, out, as_of=AS_OF
    )
    assert read_output_lines(out) == AGE_RANKING
    assert [
        read_output_lines(folder) for folder in tmp_path.glob("_unfinished-means-*")
    ] == [["1\t9"]]
    friend_reports.resume_friend_age_ranking(
        spark, "gone", "gone", means_dir, f"{out}-again"
    )
    assert read_output_lines(f"{out}-again") == AGE_RANKING


def test_run_all_reports_raises_on_failures_and_resumes_on_restart(spark, text, out):
    with pytest.raises(FileNotFoundError):
        run_all_reports(spark, *text._replace(reviewers=f"{out}-nowhere"), out, 2, 1)
    assert not Path(out).exists()

    write_text(Path(text.reviewers), *REVIEWERS, "cut off")
    with pytest.raises(
        ExceptionGroup, match=r"reports failed: category_reviewer_ratings"
    ):
        run_all_reports(spark, *text, out, 2, 1, as_of=AS_OF, strict=True)
    finished_files = sorted(Path(out, "mutual_friend_lists").iterdir())
    with pytest.raises(ValueError, match="other arguments"):
        run_all_reports(spark, *text, out, 2, 3, strict=True)
    with pytest.raises(ValueError, match="other arguments"):
        run_all_reports(spark, *text, out, 2, 1)

    write_text(Path(text.reviewers), *REVIEWERS)
    Path(out, "top_pairs_with_profiles", "_SUCCESS").unlink()
    counts = collect_by_key(run_all_reports(spark, *text, out, 2, 1, strict=True))
    assert counts == {
        name: len(lines) for name, lines in (UNORDERED_REPORTS | RANKED_REPORTS).items()
    }
    assert sorted(Path(out, "mutual_friend_lists").iterdir()) == finished_files
    for name in counts:
        assert_report(name, f"{out}/{name}")


def test_validation_accounts_for_every_line(spark, text, out):
    write_text(Path(text.businesses))
    assert collect_by_key(loads.validate_delivery(spark, *text, out)) == {
        "adjacency_lines": (6, 1),
        "profile_lines": (8, 1),
        "business_lines": (0, 0),
        "review_lines": (8, 0),
        "reviewer_lines": (3, 0),
    }
    assert {folder.name for folder in Path(out).glob("source=*")} == {
        "source=adjacency_lines",
        "source=profile_lines",
    }


@pytest.mark.parametrize("split_long_lists", [False, True])
def test_adjacency_export_and_load_round_trip(tight, tmp_path, out, split_long_lists):
    links = [
        *[(1, friend) for friend in range(40, 0, -1)],
        (1, 5),
        (1, None),
        (2, -3),
        (7, None),
    ]
    links_path = odd_tables.write_table(
        tmp_path / "links.parquet", "friend_links", links
    )
    loads.export_adjacency(tight, links_path, out, split_long_lists=split_long_lists)
    assert [line for line in read_output_lines(out) if line.endswith("\t")] == ["7\t"]
    assert (len(read_output_lines(out)) > 3) == split_long_lists
    assert collect_by_key(
        loads.load_adjacency(tight, out, f"{out}-table", strict=True)
    ) == {1: list(range(1, 41)), 2: [-3]}


def test_cli_passes_typed_arguments_to_job(spark, tmp_path, out):
    one_sided_path = write_text(tmp_path / "lists.txt", "1\t2,3", "2\t3", "3\t1,2")
    cli.main(["mutual-friend-counts", one_sided_path, out, "--one-sided", "own_list"])
    assert sorted(read_output_lines(out)) == ["1,2\t2", "1,3\t1", "2,3\t0"]
    command = "top-pairs-with-profiles lists profiles out --as-of 2019-02-28 --k 3"
    args = cli.build_parser().parse_args(command.split())
    assert (args.as_of, args.k, args.strict) == (AS_OF, 3, False)
