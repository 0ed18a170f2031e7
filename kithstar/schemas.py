"""Schemas of the stored tables. Social network users have integer ids; the review site uses unrelated string ids."""

LINES = "line_no BIGINT, line STRING"

FRIEND_LINKS = "user_id BIGINT, friend_id BIGINT"
PROFILE_VALUES = (
    "user_id BIGINT, first_name STRING, last_name STRING, street STRING, city STRING, state STRING, "
    "field_6 STRING, field_7 STRING, field_8 STRING, birth_date DATE"
)
PROFILES = f"line_no BIGINT, {PROFILE_VALUES}"
FRIEND_EVENTS = "event_id BIGINT, user_id BIGINT, friend_id BIGINT, change_type STRING, event_time TIMESTAMP"
PAIR_REQUESTS = "request_id BIGINT, user1 BIGINT, user2 BIGINT"

BUSINESSES = "business_id STRING, full_address STRING, categories STRING"
REVIEWS = "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, reviewed_at TIMESTAMP"
REVIEWERS = "user_id STRING, name STRING"
REVIEW_VERDICTS = (
    "verdict_id BIGINT, review_id STRING, is_fake BOOLEAN, decided_at TIMESTAMP"
)

TABLES = {
    "adjacency_lines": LINES,
    "profile_lines": LINES,
    "business_lines": LINES,
    "review_lines": LINES,
    "reviewer_lines": LINES,
    "friend_links": FRIEND_LINKS,
    "profiles": PROFILES,
    "friend_events": FRIEND_EVENTS,
    "pair_requests": PAIR_REQUESTS,
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "review_verdicts": REVIEW_VERDICTS,
}
