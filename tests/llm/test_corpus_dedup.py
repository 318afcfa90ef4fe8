"""Deduplication operators against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lakeshore.llm import arrays, minhash, storage, substring_dedup, suffix_dedup
from lakeshore.llm.arrays import RollingHash, word_bounds

SCHEMA = "doc_id long, text string, node string, key string"


def texts(seed: int = 1) -> list[str | None]:
    """Random word texts with exact copies, near copies, shared passages and odd ones."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(400)]
    out = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(60)]
    for base in out[:12]:
        near = base.split()
        for _ in range(rnd.randint(1, 3)):
            near[rnd.randrange(len(near))] = "changed"
            out.append(" ".join(near))
        out.append(base.upper())
    passage = " ".join(rnd.choices(words, k=60))
    out += [f"{a} {passage} {b}" for a, b in zip(out[20:28], out[30:38])]
    return [*out, out[0], out[0], None, "", "", " \n\t", "one", "one", "a" * 3000, "é" * 500, "ab" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number, text, "x", None) for number, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "one", None, None)], SCHEMA).repartition(4)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return ({tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)}) if words else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = {number: shingles(text) for number, text in enumerate(texts())}
    group = {number: number for number in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = minhash.near_duplicates(docs, 85).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    kept = minhash.drop_near_duplicates(docs, 85)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({a for a, b in group.items() if a == b})


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    rnd = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for number in range(40):  # each differs from the next in one place, so distant ones aren't alike
        base[(2 * number) % 100] = f"n{rnd.random()}"
        rows.append((number, " ".join(base)))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {row.component_id for row in found} == {0}


@pytest.mark.parametrize("group", [10_000, 2])
def test_repeated_strings_match_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(suffix_dedup, "GROUP_CONTEXTS", group)
    length = 30
    rows = docs.select("doc_id", "text").collect()
    found = {(row.doc_id, row.text): row.cut for row in suffix_dedup.cut_repeats(docs, length).collect()}
    places: dict[bytes, list] = {}
    data = [(row.text or "").encode() for row in rows]
    for number, text in enumerate(data):
        for start in range(len(text) - length + 1):
            places.setdefault(text[start:start + length], []).append((number, start))
    gone = [np.zeros(len(text) + 1, bool) for text in data]
    for starts in places.values():
        for number, start in starts if len(starts) > 1 else ():
            gone[number][start:start + length] = True
    for row, text, lost in zip(rows, data, gone):
        cut = found[row.doc_id, row.text]
        assert bytes(cut.kept) == np.frombuffer(text, np.uint8)[~lost[:-1]].tobytes()
        assert cut.n_spans == (np.diff(lost.astype(int)) == -1).sum()
    assert suffix_dedup.drop_repeats(docs, length).columns == docs.columns


def test_repeated_passages_match_brute_force(docs):
    """Passages count by their words; strings of 5,000 bytes, which no text has, leave them to do all the work."""
    words = 20
    rows = docs.select("doc_id", "text").collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", row.text or "") for row in rows]
    places: dict[tuple[str, ...], list] = {}
    for number, text in enumerate(split):
        for start in range(len(text) - words + 1):
            places.setdefault(tuple(text[start:start + words]), []).append((number, start))
    gone = [set() for _ in rows]
    for starts in places.values():
        for number, start in starts if len(starts) > 1 else ():
            gone[number].update(range(start, start + words))
    assert sum(0 < len(lost) < len(text) for lost, text in zip(gone, split)) > 20
    found = {(row.doc_id, row.text): row.cut for row in suffix_dedup.drop_repeats(
        docs.selectExpr("doc_id", "struct(text) AS whole", "text"), 5000, words=words).selectExpr("doc_id", "whole.text", "text AS cut").collect()}
    for row, text, lost in zip(rows, split, gone):
        cut = found[row.doc_id, row.text]
        assert (cut or "").split() == [word for at, word in enumerate(text) if at not in lost]
        assert lost or cut == row.text


def test_pipeline_drops_passages_of_short_words(spark):
    """Texts made up for the test share 51 words in under 400 bytes, set in different white space."""
    rnd = random.Random(3)
    passage = [f"p{rnd.randrange(10_000)}" for _ in range(51)]
    rows = []
    for number, space in enumerate([" ", " ", "\n", "  "]):
        own = [" ".join(f"w{number}x{rnd.randrange(10_000)}" for _ in range(80)) for _ in range(2)]
        rows.append((number, f"{own[0]} {space.join(passage)} {own[1]}", 0, own))
    assert len(" ".join(passage)) < 400
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, own array<string>")
    left = corpus_pipeline.drop_repeats(spark, docs, "").collect()
    assert len(left) == 4
    for row in left:
        assert row.text.split() == " ".join(row.own).split() and row.n_chars == len(row.text)


def test_windows_of_a_group_match_across_slices(monkeypatch):
    length, passage = 8, b"abcdefghijklmnop"
    contexts = [bytes([65 + n]) * n + passage[:12] for n in range(7)]  # the passage starts n bytes in
    batch = pa.record_batch([pa.array([5] * 7 + [9]), pa.array(range(8)), pa.array([*range(7), 0], pa.int32()),
                             pa.array([len(c) - length + 1 for c in contexts] + [9], pa.int32()),
                             pa.array([*contexts, passage], pa.binary())], ["key", "context", "before", "windows", "bytes"])
    for size in (2, 500):
        monkeypatch.setattr(suffix_dedup, "SLICE_CONTEXTS", size)
        parts = [row for found in suffix_dedup._repeated_parts(length)([batch]) for row in found.to_pylist()]
        assert parts == [{"key": 5, "context": n, "since": 0, "until": 12} for n in range(7)]


def test_chunks_find_shared_passages_after_insertions(spark):
    rnd = random.Random(9)
    def prose(words):
        return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(words))
    passage = prose(70)
    rows = [(0, f"{prose(90)} {passage} {prose(20)}"), (1, f"{prose(33)} {passage}"), (2, prose(200)), (3, None), (4, ""), (5, prose(50) + "x")]
    rows.append((6, rows[5][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in substring_dedup.repeated_chunks(docs).collect()}
    assert found[0].n_repeated > 150 and not found[0].removed
    assert found[1].first_doc_ids == [0] and found[1].removed
    assert found[6].n_repeated == found[6].n_bytes and found[6].first_doc_ids == [5]
    assert not any(found[k].n_repeated for k in (2, 3, 4))
    left = {row.doc_id: row.text for row in substring_dedup.drop_repeated_chunks(docs).collect()}
    assert left[0] == rows[0][1] and left[2] == rows[2][1] and left[3] is None and left[6] == ""
    assert len(left[1]) == len(rows[1][1]) - sum(b - a for a, b in found[1].removed)


@pytest.mark.parametrize("group", [10_000, 2])
def test_later_copies_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(substring_dedup, "GROUP_RUNS", group)
    rnd = random.Random(10)
    def prose(words):
        return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(words))
    rows = list(enumerate(text or "" for text in texts()))
    for _ in range(150):  # made-up passages of 51 to 80 words, each in two documents
        passage = prose(rnd.randint(51, 80))
        rows += [(len(rows) + k, f"{prose(rnd.randint(5, 40))} {passage} {prose(rnd.randint(5, 40))}") for k in range(2)]
    places: dict[bytes, list] = {}
    data = [text.encode() for _, text in rows]
    for number, text in enumerate(data):
        for start in range(len(text) - 99):
            places.setdefault(text[start:start + 100], []).append((number, start))
    repeated, later = ([np.zeros(len(text) + 1, bool) for text in data] for _ in range(2))
    for (first, begin), *others in places.values():
        for number, start in [(first, begin), *others] if others else ():
            repeated[number][start:start + 100] = True
            later[number][start:start + 100] |= number != first or start - begin >= 100
    found = substring_dedup.repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(found) == len(rows)
    for row in found:
        edges = np.flatnonzero(np.diff(np.append(False, later[row.doc_id]).astype(int))).reshape(-1, 2).tolist()
        assert (row.n_repeated, [list(span) for span in row.removed]) == (repeated[row.doc_id].sum(), edges)


@pytest.mark.parametrize("slice_texts", [500, 3])
def test_spans_of_many_texts_are_joined_apart(monkeypatch, slice_texts):
    monkeypatch.setattr(substring_dedup, "SLICE_TEXTS", slice_texts)
    rnd = random.Random(4)
    spans = [[{"since": (since := rnd.randrange(40)), "until": since + rnd.randint(1, 9), "later": rnd.random() < 0.5,
               "first_id": rnd.choice([-1, 7, 2**63 - 1])} for _ in range(rnd.randint(0, 6))] for _ in range(40)]
    kind = pa.list_(pa.struct({"since": pa.int64(), "until": pa.int64(), "later": pa.bool_(), "first_id": pa.int64()}))
    found = substring_dedup._summary(pa.array([[], *spans], kind).slice(1)).to_pylist()
    assert len(found) == len(spans)
    for row, own in zip(found, spans):
        every, gone = ({byte for span in own if span["later"] or not later for byte in range(span["since"], span["until"])} for later in (False, True))
        edges = np.flatnonzero(np.diff([byte in gone for byte in range(-1, 50)])).reshape(-1, 2).tolist()
        assert (row["n_repeated"], [list(span.values()) for span in row["removed"]]) == (len(every), edges)
        assert row["first_doc_ids"] == sorted({span["first_id"] for span in own if span["later"]})
    assert len(substring_dedup._summary(pa.array([], kind))) == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert minhash.near_duplicates(empty).count() == suffix_dedup.cut_repeats(empty).count() == 0
    assert substring_dedup.repeated_chunks(empty).count() == 0


def test_chunks_survive_insertions():
    rnd = random.Random(3)
    text = " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(2000)).encode()
    moved = text[:5000] + b" some words that came later " + text[5000:]

    def digests(data: bytes) -> list[int]:
        return substring_dedup.cut_chunks(np.frombuffer(data, np.uint8), np.array([0, len(data)]), 100, RollingHash())[1].tolist()

    before, after = digests(text), digests(moved)
    assert len(before) == len(set(before)) > 200
    assert len(set(before) - set(after)) <= 10  # only the chunks around the insertion change


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    data = np.frombuffer(" ".join(text or "" for text in texts()).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    hasher = RollingHash()
    whole, signed = hasher.of(hasher.prefix(data), starts, ends), minhash.super_minhash([starts.astype(np.uint64), ends.astype(np.uint64)], 110)
    monkeypatch.setattr(arrays, "HASHED_BYTES", 700)  # the longest word, of 3,000 letters, spans several
    monkeypatch.setattr(minhash, "SIGNED_ELEMENTS", 64)
    assert (hasher.of_words(data, starts, ends) == whole).all()
    assert (minhash.super_minhash([starts.astype(np.uint64), ends.astype(np.uint64)], 110) == signed).all()


def test_few_rows_with_long_arrays_are_not_small(spark, monkeypatch):
    """A table is sent to every task by the bytes it has, not by its number of rows."""
    monkeypatch.setattr(storage, "SMALL_BYTES", 100_000)
    found = spark.range(10).selectExpr("id", "array_repeat(struct(id AS since, id AS until), 1000) AS spans", "CAST(NULL AS array<int>) AS none")
    assert not storage.is_small(found)
    assert storage.is_small(found.drop("spans")) and storage.is_small(found.limit(0))
