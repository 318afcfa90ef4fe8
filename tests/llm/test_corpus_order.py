"""Mixing, sharding, fingerprints, piece encoding and the whole pipeline."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import corpus_pipeline
import pytest
import sentencepiece
from table_checks import tables

from lakeshore.llm import fingerprints, pieces, sharding


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(6)
    rows = [(k, " ".join(rnd.choices("abcdefgh", k=rnd.randint(1, 50))), rnd.choice(["s1", "s2", "s2", "s2", "S3", None])) for k in range(300)]
    return spark.createDataFrame([*rows, rows[0], (900, None, "s1"), (None, "x y", "s4"), (901, "", "s5")], "doc_id long, text string, source string")


def test_shards_are_equal_and_steady(docs):
    rows = sharding.assign_shards(docs, 7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    more = {row.doc_id: row.shard for row in sharding.assign_shards(docs, 8).collect()}
    assert sum(more[row.doc_id] == row.shard for row in rows) > len(rows) / 2


def test_close_fingerprints_match_all_pairs(spark):
    rnd = random.Random(8)
    values = [rnd.getrandbits(128) for _ in range(40)]
    values += [value ^ sum(1 << bit for bit in rnd.sample(range(128), rnd.randint(0, 7))) for value in values]
    table = spark.createDataFrame([(f"{value:032x}",) for value in values], "fingerprint string")
    found = {(int(row.query, 16), int(row.found, 16)) for row in fingerprints.within_radius(table, table, 5, 7).collect()}
    assert found == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 5}


def test_close_counts_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CELL_QUERIES", 15)
    monkeypatch.setattr(fingerprints, "CELL_PRINTS", 20)
    rnd = random.Random(12)
    values = [rnd.getrandbits(128) for _ in range(30)]
    values += [value ^ sum(1 << bit for bit in rnd.sample(range(128), rnd.randint(0, 40))) for value in values] + values[:5]
    table = spark.createDataFrame([(f"{value:032x}",) for value in values], "fingerprint string")
    found = {int(row.fingerprint, 16): row.close for row in fingerprints.count_within(table.limit(40), table, 24).collect()}
    assert found == {a: sum((a ^ b).bit_count() <= 24 for b in values) for a in values[:40]}


def test_next_document_completes_the_edited_text(docs):
    import hashlib
    rows = sorted(docs.where("doc_id > 0").select("doc_id", "text").collect(), key=lambda row: -row.doc_id)
    texts = [row.text or "" for row in rows]
    edited = {row.doc_id: own[:len(own) - len(own) // 3] + after[:len(own) // 3] for row, own, after in zip(rows, texts, texts[1:] + texts[:1])}
    found = fingerprints.fingerprint_changes(docs.where("doc_id > 0")).collect()
    assert {row.doc_id: row.edited_sha256 for row in found} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in edited.items()}
    assert fingerprints.fingerprint_changes(docs.where("false")).count() == 0


def test_pipeline_runs_through(spark):
    found = corpus_pipeline.run(spark, tables("odd"))
    assert found.columns == ["doc_id", "n_tokens", "tokens", "round_trip"]
    assert found.count() > 300 and found.where("not round_trip").isEmpty()
