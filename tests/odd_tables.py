"""Generate a small edge-case dataset. All names, addresses and malformed lines are synthetic."""

import itertools
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithstar import schemas

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
USER_IDS = [-(2**63), -7, *range(60), 2**40, 2**63 - 1]
START = datetime(2019, 1, 20, tzinfo=UTC)


def write_table(path: Path, table_name: str, table_rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in schemas.TABLES[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table to ``folder``; any missing from ``tables`` are written with no rows."""
    for table_name in schemas.TABLES:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return folder


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all tables deterministically from ``seed``."""
    rng = random.Random(seed)
    links = _generate_links(rng)
    reviews = _generate_reviews(rng)
    return {
        "friend_links": links,
        "profiles": _generate_profiles(rng),
        "friend_events": _generate_events(rng, links),
        "pair_requests": _generate_requests(rng, links),
        "businesses": _generate_businesses(rng),
        "reviews": reviews,
        "reviewers": _generate_reviewers(rng),
        "adjacency_lines": _numbered(rng, _adjacency_lines(_generate_links(rng))),
        "profile_lines": _numbered(rng, _profile_lines(_generate_profiles(rng))),
        "business_lines": _numbered(rng, _colon_lines(_generate_businesses(rng))),
        "review_lines": _numbered(rng, _review_lines(rng, reviews)),
        "reviewer_lines": _numbered(rng, _colon_lines(_generate_reviewers(rng))),
        "review_verdicts": _generate_verdicts(rng),
    }


def _generate_links(rng: random.Random) -> list[tuple]:
    hub_edges = [
        (hub, user)
        for hub, probability in ((0, 0.9), (26, 0.7), (3, 0.4))
        for user in USER_IDS
        if rng.random() < probability
    ]
    random_edges = [tuple(rng.sample(USER_IDS, 2)) for _ in range(110)]
    overlapping_cliques = [
        *itertools.combinations(range(30, 41), 2),
        *itertools.combinations(range(36, 45), 2),
    ][1:]
    dangling_chain = itertools.pairwise([5, *rng.sample(range(100, 109), 9)])
    indirect_path = itertools.pairwise([7, *range(110, 116), 8])
    isolated_components = [(200, 201), (210, 211), (211, 212), (212, 213), (213, 210)]
    isolated_components += [
        *itertools.pairwise([233, 230, 234, 231, 232]),
        *itertools.pairwise(range(240, 245)),
        (242, 245),
    ]
    duplicate_account_edges = itertools.product((220, 221), (0, 26, 3, 11, 12, 13))
    edges = [
        (0, 26),
        *hub_edges,
        *random_edges,
        *overlapping_cliques,
        *dangling_chain,
        *indirect_path,
        *isolated_components,
        *duplicate_account_edges,
    ]
    reciprocal_edges = [
        (26, 0),
        *[(friend, user) for user, friend in edges if rng.random() < 0.93],
    ]
    return [
        *edges,
        *reciprocal_edges,
        *[(1, 2)] * 40,
        (0, 0),
        (31, 31),
        (300, 300),
        (301, None),
        (4, None),
        (9, 999),
    ]


def _generate_profiles(rng: random.Random) -> list[tuple]:
    birth_dates = [
        None,
        date(1900, 1, 1),
        date(2000, 2, 29),
        date(1990, 2, 28),
        date(1990, 3, 1),
        date(2031, 7, 1),
    ]
    names = ["Zoë", "ZOË", " zo ë", "Al", "Al", '"Q', "", None]
    users = [
        user
        for user in [*USER_IDS, *range(100, 116), 200, 201, 301, 777]
        if rng.random() < 0.9
    ]
    profile_versions = [
        (
            user,
            rng.choice(names),
            "Lee",
            "1 Oak St",
            rng.choice(["Troy", "", None]),
            rng.choice(["Ohio", "Ohio", "Ohio", "ohio", "Évora", "", None]),
            "",
            None,
            "x",
            rng.choice(birth_dates),
        )
        for user in [*users, *rng.sample(users, 10), *[12] * 30]
    ]
    shared_fields = ("Bo", "Ek", "2 Elm", "Troy", "Utah", "", "", "", date(1980, 5, 5))
    duplicate_profiles = [(user, *shared_fields) for user in [2, *range(400, 430)]]
    return [
        (line_no * 3, *profile)
        for line_no, profile in enumerate([*profile_versions, *duplicate_profiles])
    ]


def _generate_events(rng: random.Random, links: list[tuple]) -> list[tuple]:
    event_types = ["add", "add", "add", "remove", "remove", "ADD", "mute", None]
    microsecond = timedelta(microseconds=1)
    session_gap = timedelta(minutes=30)
    week = timedelta(hours=168)
    event_links = [
        *rng.sample(links, 60),
        *[tuple(rng.sample(USER_IDS, 2)) for _ in range(40)],
        (6, None),
        (6, 6),
    ]
    events = [
        (
            *rng.choice([link, link[::-1] if link[1] is not None else link]),
            rng.choice(event_types),
            START + timedelta(hours=rng.randrange(0, 600, 20)),
        )
        for link in event_links * 2
    ]
    for _ in range(50):
        events.append(
            (
                *rng.sample([1, 2], 2),
                "add",
                START + timedelta(seconds=rng.randrange(20) * 1.5),
            )
        )
    events += [(14, 15, "add", START + microsecond * step) for step in range(25)] + [
        (15, 14, "add", START + session_gap)
    ]
    events += [
        (500, friend, "add", START + offset)
        for friend, offset in enumerate(
            [session_gap * 0, session_gap, session_gap * 2 + microsecond]
        )
    ]
    events += [
        (501, 1, "add", START + timedelta(minutes=25 * step)) for step in range(12)
    ]
    events += [(502, 503, "add", START), (503, 502, "add", START + week)]
    events += [(504, 505, "add", START), (505, 504, "add", START + week + microsecond)]
    events += [
        (506, 1, "add", datetime(1970, 1, 1, tzinfo=UTC) + offset)
        for offset in (-session_gap + microsecond, session_gap - microsecond)
    ]
    events += [
        (200, 201, "remove", START + week * 9),
        (201, 200, "remove", START + week * 9),
        (0, 0, "remove", START),
    ]
    rng.shuffle(events)
    event_rows = [(event_id, *event) for event_id, event in enumerate(events)]
    return event_rows + rng.sample(event_rows, 30)


def _generate_requests(rng: random.Random, links: list[tuple]) -> list[tuple]:
    users = sorted({user for user, _ in links})
    pairs = [
        *rng.sample(links, 40),
        *[tuple(rng.sample(users, 2)) for _ in range(150)],
        *[(26, 0)] * 25,
    ]
    pairs += [(104, user) for user in [*users[:25], *range(100, 109)]]
    pairs += [
        *itertools.combinations(range(230, 235), 2),
        *itertools.combinations(range(240, 246), 2),
        (201, 200),
    ]
    pairs += [
        (0, 0),
        (5, 5),
        (888, 888),
        (888, 1),
        (None, 0),
        (31, None),
        (None, None),
        (210, 212),
        (200, 210),
    ]
    return [(request_id, *pair) for request_id, pair in enumerate(pairs)]


def _generate_businesses(rng: random.Random) -> list[tuple]:
    addresses = [
        "1 Main StTroy, NY 12180",
        "1 MAIN ST. Troy; ny 12180",
        "2 Bay RdSUNNYVALE, CA 94086",
        "3 Élm, NY 1218",
        "3 élm, NY 1218",
        "😀 NY",
        "～ NY",
        "4 Oak, TX 78705 ",
        "5 Fir, TX 78705",
        "...",
        "",
        None,
    ]
    categories = [
        "List(Colleges & Universities)",
        "List(Schooling, Colleges & Universities)",
        "List(colleges & universities)",
        "List(Maps, Charts & Globes, Maps, Bars, Bars)",
        "List(Stews (Regional), , Charts & Globes)",
        "List()",
        "List(Bars",
        "",
        None,
    ]
    business_ids = [f"b{i}" for i in [*range(30), *range(8), *[2] * 40, 98, 99]]
    listings = [
        (business_id, rng.choice(addresses), rng.choice(categories))
        for business_id in business_ids
    ]
    return [
        *listings,
        *rng.sample(listings, 15),
        *[("b0", addresses[0], categories[0])] * 3,
    ]


def _generate_reviewers(rng: random.Random) -> list[tuple]:
    names = ["Inés R.", "Lee, S.", '"Doc" Q.', " sam", "", None]
    return [(f"u{i}", rng.choice(names)) for i in [*range(55), *range(15), *[1] * 25]]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    def generate_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.05
            else START - timedelta(minutes=rng.randrange(900_000))
        )

    stars = [
        *[1.0, 2.0, 3.0, 4.0, 5.0] * 5,
        3.5,
        0.0,
        -1.0,
        10.0,
        math.nan,
        math.inf,
        None,
    ]
    users = [f"u{i}" for i in range(60)]
    businesses = [f"b{i}" for i in range(34)]
    user_business_pairs = [
        (rng.choice([*users, "U1", None]), rng.choice([*businesses, "B1", None]))
        for _ in range(260)
    ]
    user_business_pairs += [
        (user, business)
        for user in users
        for business in ("b0", "b1")
        if rng.random() < 0.8
    ]
    user_business_pairs += [
        (user, business)
        for user in ("u0", "u1", "u2")
        for business in businesses
        if rng.random() < 0.8
    ]
    user_business_pairs += [(None, None)] * 25
    ratings = [
        (*pair, rng.choice(stars), generate_timestamp()) for pair in user_business_pairs
    ]
    large_ring = itertools.product(users[10:35], ("b3", "b4", "b5"))
    partial_overlap = itertools.product(users[35:40], ("b3", "b4"))
    chained_ring = [
        *itertools.product(("u50", "u51"), businesses[6:9]),
        *itertools.product(("u51", "u52"), businesses[9:12]),
    ]
    for pair in [*large_ring, *partial_overlap, *chained_ring]:
        ratings.append((*pair, 5.0, START + timedelta(seconds=rng.choice([0, 86_399]))))
    ratings += [
        (user, "b12", 1.0, START + timedelta(days=day))
        for user in ("u55", "u56")
        for day in range(3)
    ]
    ratings += [
        ("u57", "b3", 2.0, START - timedelta(days=days)) for days in (1, 28, 29)
    ]
    ratings += [("u58", "b13", 4.0, datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC))]
    reviews = [(f"r{i % 450}", *rating) for i, rating in enumerate(ratings)]
    return [*reviews, *rng.sample(reviews, 20), *[("r7", "u7", "b0", 4.0, START)] * 200]


def _generate_verdicts(rng: random.Random) -> list[tuple]:
    review_ids = [
        *(f"r{rng.randrange(480)}" for _ in range(400)),
        *["r7"] * 40,
        *["R7"] * 30,
    ]
    verdict_ids = rng.sample(range(-500, 500), len(review_ids))
    return [
        (verdict_id, review_id, rng.choice([True, True, False, None]), START)
        for verdict_id, review_id in zip(verdict_ids, review_ids, strict=True)
    ]


def _numbered(rng: random.Random, lines: list[str]) -> list[tuple]:
    return list(zip(rng.sample(range(10 * len(lines)), len(lines)), lines, strict=True))


def _adjacency_lines(links: list[tuple]) -> list[str]:
    groups = itertools.groupby(links, key=lambda link: link[0])
    lines = [
        f"{user}\t{','.join(str(friend) for _, friend in group if friend is not None)}"
        for user, group in groups
    ]
    valid_variants = ["1\t2,3,", "1\t4,,,", "1\t5\t\t", " +1 \t 6 , -7,008"]
    malformed_lines = [
        "",
        "\t",
        "6",
        "\t2",
        "1\t2\t3",
        "1\t\t2",
        "1\t2,,3",
        "1\t,2",
        "1\t,",
        "1\t2, ",
        "x\t2",
        "1\t2.0",
    ]
    malformed_lines += [
        "1\t+",
        "1\t2 3",
        "1\t2-3",
        "1\t٣",
        "1\t\x0b2",
        f"1\t{2**63}",
        f"{2**63}\t1",
    ]
    return lines + valid_variants + malformed_lines


def _profile_lines(profiles: list[tuple]) -> list[str]:
    lines = [
        ",".join(
            [
                str(user),
                *[
                    field or ""
                    for field in [
                        *fields,
                        birth_date and f"{birth_date.month}/{birth_date:%d/%Y}",
                    ]
                ],
            ]
        )
        for _, user, *fields, birth_date in profiles
    ]
    dates = [
        "2/30/1990",
        "2/29/1900",
        "13/1/1990",
        "0/1/1990",
        "1/1/90",
        "1990-01-01",
        " 1/1/1990",
        "1/1/0000",
        "1/1/1990,,",
        "1/1/1990,x",
        "10/10/1582",
    ]
    lines += [f"{600 + i},A,B,C,D,E,,,,{text}" for i, text in enumerate(dates)]
    return [*lines, "", "7,Short,Row", "x,A,B,C,D,E,,,,bad", " 650 ,,,,,,,,,1/1/1990"]


def _colon_lines(records: list[tuple]) -> list[str]:
    lines = [
        "::".join("" if value is None else str(value) for value in record)
        for record in records
    ]
    lines += [
        "",
        "::",
        "u1::",
        "u1:::",
        "u1::::x",
        "b1:::NY::c",
        "b1::NY:::",
        "b1::NY::::",
        "::::::5",
        "a::b::c::4::e",
    ]
    return lines


def _review_lines(rng: random.Random, reviews: list[tuple]) -> list[str]:
    updated_reviews = [
        (*review[:3], rng.choice([review[3], 2.0]))
        for review in rng.sample(reviews, 150)
    ]
    stars = [
        "4",
        " +4.50 ",
        "-0.5",
        "four",
        "4,0",
        "NaN",
        "4.",
        ".5",
        "1e0",
        "4d",
        ":4",
    ]
    new_reviews = [
        (f"n{i % 25}", f"u{i}", f"b{i % 9}", text) for i, text in enumerate(stars * 4)
    ]
    return _colon_lines(updated_reviews + new_reviews)
