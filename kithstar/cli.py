"""Command-line interface with one subcommand per batch job and arguments derived from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from kithstar.jobs import (
    all_reports,
    friend_reports,
    loads,
    merges,
    moderation,
    review_reports,
    upkeep,
)
from kithstar.session import build_session
from kithstar.sources.scratch import scratch_scope

JOBS: tuple[Callable[..., object], ...] = (
    all_reports.run_all_reports,
    friend_reports.mutual_friend_lists,
    friend_reports.mutual_friend_counts,
    friend_reports.top_mutual_pairs,
    friend_reports.top_saved_pairs,
    friend_reports.top_pairs_with_profiles,
    friend_reports.pair_mutual_friend_states,
    friend_reports.avg_friend_age,
    friend_reports.top_avg_friend_age,
    friend_reports.resume_friend_age_ranking,
    review_reports.category_reviewer_ratings,
    review_reports.lowest_rated_businesses,
    loads.validate_delivery,
    loads.load_adjacency,
    loads.load_profiles,
    loads.load_businesses,
    loads.load_reviews,
    loads.load_reviewers,
    loads.export_adjacency,
    loads.export_shared_friends,
    loads.extract_category,
    loads.publish_review_details,
    merges.upsert_profiles,
    merges.upsert_reviews,
    merges.merge_friend_events,
    merges.refresh_mutual_counts,
    upkeep.apply_delivery,
    upkeep.repair_friend_graph,
    upkeep.build_link_history,
    upkeep.shard_friend_graph,
    moderation.apply_review_verdicts,
)


def _argument_options(annotation: object) -> dict[str, object]:
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": typing.get_args(annotation)}
    if annotation == date | None:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {"type": annotation}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required job parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="kithstar", description="Batch jobs on friend lists and business reviews."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = _argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions propagate so that the process exits with a non-zero status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kithstar").setLevel(logging.INFO)
    job = arguments.pop("job")
    with scratch_scope():
        job(SparkSession.getActiveSession() or build_session(), **arguments)
