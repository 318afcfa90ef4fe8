"""Micro-blog jobs over the activity log (``social_actions``) and landed friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import social as ops
from lakeshore.session import work_path
from lakeshore.sinks.files import write_clustered
from lakeshore.sources.landing import SOCIAL_FOLDER, landing_lines
from lakeshore.sources.tables import read_table


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Rows repeated with the same action_id are copies.
    return read_table(spark, tables_dir, "social_actions").dropDuplicates(["action_id"])


_ACTIONS = "WITH a AS (SELECT DISTINCT * FROM social_actions)"
_LIVE = _ACTIONS + """,
e AS (SELECT * FROM a WHERE action IN ('follow', 'unfollow') AND target_user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, target_user_id ORDER BY ts DESC, action_id DESC) = 1),
live AS (SELECT user_id AS follower, target_user_id AS followee, ts AS since FROM e WHERE action = 'follow')
"""


def current_follows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live follow relations; stored both as following (by follower) and followed-by (by
    followee), and returned as read back from the following table."""
    live = ops.current_follows(_actions(spark, tables_dir))
    root = out_dir or work_path(spark, "tables", "follows")
    following = write_clustered(spark, live, f"{root}/following", "follower")
    write_clustered(spark, live.select("followee", "follower", "since"), f"{root}/followed_by", "followee")
    return following


CURRENT_FOLLOWS_SQL = _LIVE + "SELECT * FROM live"


def home_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's feed of the latest three posts per followed author; stored as an inbox table
    keyed by (user, author) and returned as read back."""
    actions = _actions(spark, tables_dir)
    feeds = ops.home_feeds(ops.current_follows(actions), ops.posts(actions), 3)
    return write_clustered(spark, feeds, out_dir or work_path(spark, "tables", "inbox"), "user_id")


HOME_FEEDS_SQL = _LIVE + """,
p AS (SELECT user_id AS author_id, action_id AS post_id, ts AS post_ts,
             row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, action_id DESC) AS author_rank
      FROM a WHERE action = 'post')
SELECT l.follower AS user_id, p.author_id, p.post_id, p.post_ts, CAST(p.author_rank AS INTEGER) AS author_rank
FROM live l JOIN p ON p.author_id = l.followee WHERE p.author_rank <= 3
"""


def user_timelines(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """Each posting user's latest five posts, newest first."""
    return ops.user_timelines(ops.posts(_actions(spark, tables_dir)), limit)


USER_TIMELINES_SQL = _ACTIONS + """
SELECT user_id, action_id AS post_id, content, ts,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, action_id DESC) AS INTEGER) AS rank
FROM a WHERE action = 'post' QUALIFY rank <= 5
"""


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of people, the friends both of them list."""
    return ops.common_friends(ops.friend_edges(landing_lines(spark, tables_dir, SOCIAL_FOLDER)))


COMMON_FRIENDS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_path, line_no) line FROM landing_lines
           WHERE starts_with(file_path, '/landing/social/') AND contains(line, ':')),
s AS (SELECT regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS person,
             unnest(string_split(substr(line, strpos(line, ':') + 1), ',')) AS f FROM l),
e AS (SELECT DISTINCT person, regexp_replace(f, '^\s+|\s+$', '', 'g') AS friend FROM s),
k AS (SELECT * FROM e WHERE person <> '' AND friend <> '')
SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS common,
       CAST(count(*) AS INTEGER) AS common_count
FROM k a JOIN k b ON a.friend = b.friend AND a.person < b.person GROUP BY a.person, b.person
"""


def post_word_count(spark: SparkSession, tables_dir: str, drop_numeric: bool = False) -> DataFrame:
    """Case-sensitive word counts over all post texts."""
    return ops.word_count(ops.posts(_actions(spark, tables_dir)), "content", drop_numeric)


POST_WORD_COUNT_SQL = _ACTIONS + """,
w AS (SELECT unnest(regexp_split_to_array(content, '[^A-Za-z0-9_]+')) AS word FROM a
      WHERE action = 'post' AND content IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""


def long_post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of post texts longer than ten characters, with their position."""
    return ops.long_tokens(ops.posts(_actions(spark, tables_dir)), 11)


LONG_POST_TOKENS_SQL = _ACTIONS + """,
t AS (SELECT action_id AS post_id, unnest(string_split(content, ' ')) AS token,
             unnest(range(0, len(string_split(content, ' ')))) AS position
      FROM a WHERE action = 'post' AND content IS NOT NULL)
SELECT post_id, CAST(position AS INTEGER) AS position, token FROM t WHERE length(token) > 10
"""


def timestamped_publish(spark: SparkSession, tables_dir: str, sep: str = ",",
                        out_dir: str | None = None) -> DataFrame:
    """Posts as topic messages keyed by post id, each value prefixed with its event time; the
    messages are written to a message sink folder and returned as read back."""
    from lakeshore.sinks.messages import publish
    messages = ops.timestamped_messages(ops.posts(_actions(spark, tables_dir)), "posts", sep)
    return publish(spark, messages, out_dir or work_path(spark, "topics", "posts"))


TIMESTAMPED_PUBLISH_SQL = _ACTIONS + """
SELECT 'posts' AS topic, CAST(action_id AS VARCHAR) AS key,
       CAST(epoch_us(ts) // 1000 AS VARCHAR) || ',' || coalesce(content, '') AS value
FROM a WHERE action = 'post'
"""
