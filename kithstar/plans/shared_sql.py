"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They define the expected results with plain self-joins and window functions, and share no logic with the Spark plans.
"""

from kithstar.plans.parameters import AS_OF


def split_lines_sql(table: str, separator: str) -> str:
    """Build a subquery that splits lines into fields ``f`` with count ``n``, not counting trailing empty fields."""
    last_non_empty_index = (
        "list_max(list_transform(f, lambda field, i: if(field <> '', i, 0)))"
    )
    return f"(SELECT *, string_split(line, '{separator}') AS f, {last_non_empty_index} AS n FROM {table})"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def pair_tables_sql(links_table: str, prefix: str = "") -> str:
    """Build the ``pairs``, ``shared`` (mutual friends) and ``counts`` CTEs for a table of distinct links."""
    return f"""
{prefix}pairs AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(*) = 2 AS two_sided, min(user_id) AS lister
    FROM {links_table} GROUP BY ALL),
{prefix}shared AS (
    SELECT user_a, user_b, a.friend_id
    FROM {prefix}pairs JOIN {links_table} a ON a.user_id = user_a
    JOIN {links_table} b ON b.user_id = user_b AND b.friend_id = a.friend_id WHERE two_sided),
{prefix}counts AS (
    SELECT user_a, user_b, count(friend_id) AS mutual_count
    FROM {prefix}pairs LEFT JOIN {prefix}shared USING (user_a, user_b) GROUP BY ALL)"""


_TAB = "\t"
_IS_BEFORE_BIRTHDAY = (
    f"(month(birth_date), day(birth_date)) > ({AS_OF.month}, {AS_OF.day})"
)

_DERIVED_FRIEND_CTES = f"""{pair_tables_sql("links")},
people AS (
    SELECT *, {AS_OF.year} - year(birth_date) - CAST({_IS_BEFORE_BIRTHDAY} AS INT) AS age FROM users),
top_pairs AS (
    SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) - 1 AS position, *
    FROM counts QUALIFY position < 10),
labelled_pairs AS (
    SELECT user_a, user_b, '[' || coalesce(string_agg(label, ',' ORDER BY friend_id), '') || ']' AS mutual_friends
    FROM pairs LEFT JOIN (
        SELECT shared.*, if(user_id IS NULL, 'null', concat(first_name, ':', state)) AS label
        FROM shared LEFT JOIN users ON user_id = friend_id) USING (user_a, user_b)
    GROUP BY ALL),
friend_ages AS (
    SELECT links.user_id, friend_id, age FROM links JOIN people ON people.user_id = friend_id),
mean_ages AS (
    SELECT user_id, CAST(sum(age) // count(*) AS BIGINT) AS avg_friend_age
    FROM friend_ages WHERE age IS NOT NULL GROUP BY ALL),
age_ranking AS (
    SELECT row_number() OVER (ORDER BY avg_friend_age DESC, user_id) - 1 AS position, * FROM mean_ages)"""

_PARSED_LINES_CTES = rf"""
parsed_adjacency AS (
    SELECT line_no, line, {_parse_integer_sql("f[1]")} AS user_id,
           list_transform(string_split(rtrim(f[2], ','), ','), lambda item: {_parse_integer_sql("item")}) AS friends,
           CASE WHEN n <> 2 THEN 'field_count'
                WHEN user_id IS NULL OR list_count(friends) < len(friends) THEN 'bad_id' END AS reason
    FROM {split_lines_sql("adjacency_lines", _TAB)}),
parsed_profiles AS (
    SELECT line_no, line, {_parse_integer_sql("f[1]")} AS user_id, f[2] AS first_name, f[3] AS last_name, f[4] AS street,
           f[5] AS city, f[6] AS state, f[7] AS field_6, f[8] AS field_7, f[9] AS field_8,
           CASE WHEN regexp_full_match(f[10], '\d\d?/\d\d?/\d\d\d\d') AND NOT ends_with(f[10], '0000')
                THEN CAST(try_strptime(f[10], '%m/%d/%Y') AS DATE) END AS birth_date,
           CASE WHEN n <> 10 THEN 'field_count' WHEN user_id IS NULL THEN 'bad_id'
                WHEN birth_date IS NULL THEN 'bad_date' END AS reason
    FROM {split_lines_sql("profile_lines", ",")}),
parsed_businesses AS (
    SELECT line_no, line, f[1] AS business_id, f[2] AS full_address, f[3] AS categories,
           CASE WHEN n < 3 THEN 'field_count' END AS reason
    FROM {split_lines_sql("business_lines", "::")}),
parsed_reviews AS (
    SELECT line_no, line, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
           CASE WHEN regexp_full_match(f[4], ' *[+-]?\d+(\.\d+)? *') THEN try_cast(trim(f[4]) AS DOUBLE) END AS stars,
           CASE WHEN n < 4 THEN 'field_count' WHEN stars IS NULL THEN 'bad_stars' END AS reason
    FROM {split_lines_sql("review_lines", "::")}),
parsed_reviewers AS (
    SELECT line_no, line, f[1] AS user_id, f[2] AS name, CASE WHEN n < 2 THEN 'field_count' END AS reason
    FROM {split_lines_sql("reviewer_lines", "::")}),
delivered_entries AS (SELECT user_id, unnest(friends) AS friend_id FROM parsed_adjacency WHERE reason IS NULL),
delivered_links AS (SELECT DISTINCT * FROM delivered_entries),
delivered_users AS (
    SELECT * EXCLUDE (line_no, line, reason) FROM parsed_profiles WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
delivered_businesses AS (SELECT * EXCLUDE (line_no, line, reason) FROM parsed_businesses WHERE reason IS NULL),
delivered_reviews AS (SELECT * EXCLUDE (line_no, line, reason) FROM parsed_reviews WHERE reason IS NULL),
delivered_reviewers AS (SELECT * EXCLUDE (line_no, line, reason) FROM parsed_reviewers WHERE reason IS NULL),
last_review_lines AS (
    SELECT review_id, user_id, business_id, stars, line_no FROM parsed_reviews WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1)"""

# Each of these opens a WITH clause. Follow it with a comma and more CTEs, or with the final SELECT.
WITH_RAW_INPUTS = f"""
WITH {_PARSED_LINES_CTES},
links AS (FROM delivered_links),
users AS (FROM delivered_users),{_DERIVED_FRIEND_CTES}"""

WITH_FRIENDS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT user_id, friend_id FROM friend_links WHERE friend_id IS NOT NULL),
users AS (
    SELECT * EXCLUDE (line_no) FROM profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),{_DERIVED_FRIEND_CTES},
ids AS (SELECT user_id FROM friend_links UNION SELECT friend_id FROM links)"""

WITH_NETWORK = f"""{WITH_FRIENDS},
friends AS (FROM (FROM links UNION SELECT friend_id, user_id FROM links) WHERE user_id <> friend_id),
degrees AS (SELECT user_id, count(*) AS friend_count FROM friends GROUP BY ALL),
common AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS mutual_count, sum(1 / ln(friend_count)) AS rarity_score
    FROM friends a JOIN friends b USING (friend_id) JOIN degrees ON degrees.user_id = a.friend_id
    WHERE a.user_id <> b.user_id GROUP BY ALL),
ties AS (
    SELECT user_id, friend_id, coalesce(mutual_count, 0) AS mutual_count, coalesce(rarity_score, 0) AS rarity_score
    FROM friends LEFT JOIN common ON user_a = user_id AND user_b = friend_id)"""

WITH_CHANGES = f"""{WITH_FRIENDS},{_PARSED_LINES_CTES},
changes AS (SELECT DISTINCT * FROM friend_events WHERE friend_id IS NOT NULL AND change_type IN ('add', 'remove')),
adds AS (SELECT *, epoch_us(event_time) AS micros FROM changes WHERE change_type = 'add' AND user_id <> friend_id),
answers AS (
    SELECT a.event_id, a.user_id, a.friend_id, b.event_id AS answer_event_id,
           (b.micros - a.micros) // 1000000 AS wait_seconds
    FROM adds a JOIN adds b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
    WHERE (b.micros, b.event_id) > (a.micros, a.event_id) AND b.micros - a.micros <= 168 * 3600000000
    QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.micros, b.event_id) = 1),
last_changes AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY user_id, friend_id ORDER BY event_time DESC, event_id DESC) = 1),
new_links AS (
    SELECT user_id, friend_id, event_time AS added_at
    FROM links FULL JOIN last_changes USING (user_id, friend_id)
    WHERE change_type IS DISTINCT FROM 'remove'),{pair_tables_sql("new_links", "new_")}"""

WITH_REVIEWS = r"""
WITH RECURSIVE ratings AS (
    SELECT business_id, count(*) AS review_count, sum(stars) / count(*) AS avg_stars
    FROM reviews WHERE business_id IS NOT NULL AND isfinite(stars) GROUP BY ALL),
rated_listings AS (SELECT DISTINCT businesses.*, avg_stars FROM businesses JOIN ratings USING (business_id)),
valid AS (
    SELECT *, CAST(make_timestamp(epoch_us(reviewed_at)) AS DATE) AS review_day
    FROM reviews WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5),
signed AS (FROM valid WHERE user_id IS NOT NULL),
visits AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
states AS (
    SELECT business_id, min(nullif(regexp_extract(full_address, ', ([A-Z][A-Z]) \d\d\d\d\d$', 1), '')) AS state
    FROM businesses GROUP BY ALL),
colleges AS (SELECT DISTINCT business_id FROM businesses WHERE contains(categories, 'Colleges & Universities')),
authors AS (SELECT user_id, min(name) AS name FROM reviewers GROUP BY ALL)"""

LISTING_POSITION = "row_number() OVER (ORDER BY avg_stars, business_id, full_address NULLS FIRST, categories NULLS FIRST) - 1"
