"""Micro-blog feed jobs: follow graph, feeds, timelines, friend lists and post text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_ws, word_tokens
from lakeshore.operators.common import top_n_per_group

# Rows (pair of persons, common friend) that a task handles at once.
PAIR_ROWS = 1_000_000


def posts(actions: DataFrame) -> DataFrame:
    """Post actions with ``post_id`` (the action id)."""
    return (actions.where(F.col("action") == "post")
            .select("user_id", F.col("action_id").alias("post_id"), "ts", "content"))


def current_follows(actions: DataFrame) -> DataFrame:
    """Live follow edges: per (user, target) the latest follow/unfollow (time, then action id)
    decides; ``since`` is the time of that latest follow.  Re-follows are live again."""
    edges = actions.where(F.col("action").isin("follow", "unfollow") & F.col("target_user_id").isNotNull())
    latest = (edges.groupBy("user_id", "target_user_id")
              .agg(F.max_by(F.struct("action", "ts"), F.struct("ts", "action_id")).alias("l")))
    return (latest.where(F.col("l.action") == "follow")
            .select(F.col("user_id").alias("follower"), F.col("target_user_id").alias("followee"),
                    F.col("l.ts").alias("since")))


def home_feeds(follows: DataFrame, post_rows: DataFrame, per_author: int = 3) -> DataFrame:
    """Each follower's feed: the latest ``per_author`` posts of everyone they follow now.

    Authors are trimmed to their latest posts before the join, so a popular author contributes
    at most ``per_author`` rows per follower; adaptive execution splits hot-author partitions.
    """
    latest = top_n_per_group(post_rows, ["user_id"], [F.col("ts").desc(), F.col("post_id").desc()],
                             per_author, "author_rank")
    return (follows.select(F.col("follower").alias("user_id"), F.col("followee").alias("author_id"))
            .join(latest.select(F.col("user_id").alias("author_id"), "post_id",
                                F.col("ts").alias("post_ts"), "author_rank"), "author_id")
            .select("user_id", "author_id", "post_id", "post_ts", F.col("author_rank").cast("int")))


def user_timelines(post_rows: DataFrame, limit: int = 5) -> DataFrame:
    """Each posting user's latest ``limit`` posts, newest first (rank 1)."""
    ranked = top_n_per_group(post_rows, ["user_id"], [F.col("ts").desc(), F.col("post_id").desc()], limit)
    return ranked.select("user_id", "post_id", "content", "ts", F.col("rank").cast("int"))


def friend_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """(person, friend) edges from 'person:f1,f2,...' lines; names trimmed, empty ones dropped,
    lines of one person merged."""
    pos = F.instr(F.col(line), ":")
    person = strip_ws(F.substring_index(F.col(line), ":", 1))
    friends = F.transform(F.split(F.expr(f"substr({line}, instr({line}, ':') + 1)"), ",", -1), strip_ws)
    return (lines.where(pos > 0)
            .select(person.alias("person"), F.explode(friends).alias("friend"))
            .where((F.col("person") != "") & (F.col("friend") != "")).distinct())


def _slice_pairs(lists: pa.Table) -> Iterator[pa.RecordBatch]:
    """The pairs of persons with common friends between two slices, or within one."""
    lists = lists.take(pc.sort_indices(lists["person"])).combine_chunks()
    names, slices = lists["person"].combine_chunks(), lists["slice"].to_numpy()
    friends = lists["friends"].combine_chunks()
    listed = friends.flatten().dictionary_encode()
    order = pc.sort_indices(listed.dictionary).to_numpy()
    friend = np.argsort(order)[listed.indices.to_numpy()]
    person = np.repeat(np.arange(len(names)), friends.value_lengths().to_numpy())
    by_person = np.lexsort((friend, person))
    friend, person = friend[by_person], person[by_person]
    within = slices.min() == slices.max()
    second = slices[person] == slices.max()
    # The second slice's persons by friend; those of the first look them up.
    by_friend = np.flatnonzero(second)[np.argsort(friend[second], kind="stable")]
    listers, count = person[by_friend], np.bincount(friend[second], minlength=len(order))
    begin = np.cumsum(count) - count
    if not within:
        friend, person = friend[~second], person[~second]
    reach = np.cumsum(np.bincount(person, weights=count[friend], minlength=len(names))) // PAIR_ROWS
    cuts = np.searchsorted(person, [0, *np.flatnonzero(np.diff(reach)) + 1, len(names)])
    for since, until in zip(cuts, cuts[1:]):
        own, times = friend[since:until], count[friend[since:until]]
        common, one = np.repeat(own, times), np.repeat(person[since:until], times)
        other = listers[np.repeat(begin[own] - np.cumsum(times) + times, times) + np.arange(len(one))]
        if within:
            later = other > one
            common, one, other = common[later], one[later], other[later]
        if not len(one):
            continue
        pair = one * len(names) + other
        sort = np.argsort(pair, kind="stable")
        common, pair = common[sort], pair[sort]
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        one, other = one[sort][first], other[sort][first]
        offsets = np.append(first, len(pair)).astype(np.int32)
        yield pa.record_batch(
            [names.take(pa.array(np.minimum(one, other))), names.take(pa.array(np.maximum(one, other))),
             pa.ListArray.from_arrays(pa.array(offsets), listed.dictionary.take(pa.array(order[common]))),
             pa.array(np.diff(offsets))], ["person_a", "person_b", "common", "common_count"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the friend lists of each meeting; the input is sorted by meeting."""
    held, current = [], None
    for batch in batches:
        meetings = batch["meeting"].to_numpy()
        starts = np.flatnonzero(np.append(True, meetings[1:] != meetings[:-1])[:len(meetings)])
        for since, until in zip(starts, np.append(starts[1:], len(meetings))):
            if held and meetings[since] != current:
                yield from _slice_pairs(pa.Table.from_batches(held))
                held = []
            current = meetings[since]
            held.append(batch.slice(since, until - since))
    if held:
        yield from _slice_pairs(pa.Table.from_batches(held))


def common_friends(edges: DataFrame, salt_threshold: int = 1000, max_salts: int = 32) -> DataFrame:
    """For every pair of persons (a < b) listing a common friend, the sorted common friends.

    A friend listed by many persons makes pairs by the square of their number, so pairs are never
    shuffled or held: persons are dealt into slices of about ``salt_threshold`` (at most
    ``max_salts`` slices), and any two slices meet in a task that returns their pairs as it finds
    them.  Only the friend lists are shuffled, once for each slice.
    """
    lists = edges.dropna(subset=["person", "friend"]).groupBy("person").agg(F.collect_set("friend").alias("friends"))
    slices = min(max_salts, 1 + lists.count() // salt_threshold)
    own = F.pmod(F.xxhash64("person"), F.lit(slices)).cast("int")
    dealt = lists.withColumn("slice", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    meeting = F.least("slice", "other") * slices + F.greatest("slice", "other")
    return (dealt.select(meeting.alias("meeting"), "slice", "person", "friends")
            .repartition(slices * (slices + 1) // 2, "meeting").sortWithinPartitions("meeting")
            .mapInArrow(_meet, "person_a string, person_b string, common array<string>, common_count int"))


def word_count(texts: DataFrame, col: str, drop_numeric: bool = False) -> DataFrame:
    """Case-sensitive word counts; words split at every character that is not an ASCII letter,
    digit or underscore.  With ``drop_numeric`` all-digit words are left out."""
    words = texts.select(F.explode(word_tokens(F.col(col))).alias("word"))
    if drop_numeric:
        words = words.where(~F.col("word").rlike(r"^[0-9]+$"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def long_tokens(post_rows: DataFrame, min_chars: int = 11) -> DataFrame:
    """Space-separated tokens of post texts with at least ``min_chars`` characters, with their
    0-based position in the split."""
    return (post_rows.where(F.col("content").isNotNull())
            .select("post_id", F.posexplode(F.split(F.col("content"), " ", -1)).alias("position", "token"))
            .where(F.length("token") >= min_chars)
            .select("post_id", F.col("position").cast("int"), "token"))


def timestamped_messages(post_rows: DataFrame, topic: str = "posts", sep: str = ",") -> DataFrame:
    """Message rows (topic, key, value): the value is the event time in epoch ms, ``sep`` and the
    text; the key is the post id, unique per post, so a resent message is recognisable."""
    return post_rows.select(
        F.lit(topic).alias("topic"), F.col("post_id").cast("string").alias("key"),
        F.concat(F.unix_millis("ts").cast("string"), F.lit(sep), F.coalesce("content", F.lit(""))).alias("value"))
