"""Exact and near duplicates against brute-force versions on small rows."""

import hashlib
import os
import random

import duckdb
import pytest
import xxhash

from mailplan.llm.exact_dedup import EXACT_DEDUP_SQL, drop_duplicates, duplicate_groups, exact_dedup
from mailplan.llm.simhash import linked_fingerprints, near_duplicates, text_fingerprint

ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "same texT "), (4, None), (5, ""), (6, "É"), (7, "é"),
        (8, "x" * 300 + "a"), (9, "x" * 300 + "b"), (10, "X" * 300 + "A"), (None, "alone"), (11, "Same text")]


def table(spark, rows=ROWS):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([(*r, "d", 7) for r in rows], "doc_id long, text string, digest string, keep_id int")


def test_equal_texts_are_grouped_whatever_their_case(spark):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in duplicate_groups(table(spark)).collect()}
    assert got == {1: (11, 3), 2: (11, 3), 11: (11, 3), 4: (5, 2), 5: (5, 2), 8: (10, 2), 10: (10, 2)}


def test_dropping_duplicates_keeps_columns_and_lone_rows(spark):
    docs = table(spark)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 5, 6, 7, 9, 10, 11, None}


def test_no_documents(spark):
    empty = table(spark).limit(0)
    assert duplicate_groups(empty).count() == drop_duplicates(empty).count() == 0
    assert near_duplicates(empty, 4, 4).count() == 0


def test_exact_dedup_equals_its_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    want = sorted(con.sql(EXACT_DEDUP_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_dedup(spark, folder).select(*columns).collect()) == want
    text, digest = con.execute(f"SELECT text FROM documents WHERE doc_id = {want[0][0]}").fetchone()[0], want[0][4]
    assert hashlib.sha256(text.encode().lower()).hexdigest() == digest


def plain_fingerprint(text, words):
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "one", "One two three", "a b c d", "a b c d " * 5, "ÉA b c\x0bd e f"])
def test_fingerprint_counts_every_shingle(text):
    assert text_fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("bits", [2, 4, 5])
def test_every_close_pair_of_fingerprints_is_linked(spark, bits):
    rng = random.Random(bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(5):
            prints.add(at)
            for _ in range(rng.randint(1, bits + 1)):
                at ^= 1 << rng.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits}
    df = spark.createDataFrame([(p, p) for p in signed], "fingerprint long, group long")
    assert {tuple(r) for r in linked_fingerprints(df, bits).collect()} == want


def test_groups_around_hubs_lose_no_link(spark):
    # Made-up words: copies of one text with a few other words in each, so that fingerprints spread around one.
    rng, words = random.Random(7), [f"w{i}" for i in range(300)]
    rows = []
    for i in range(150):
        text = list(words)
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(300)] = f"n{rng.randrange(99)}"
        rows.append((i, " ".join(text)))
    prints = {i: text_fingerprint(t, 4) for i, t in rows}
    want = {i: i for i in prints}
    for _ in prints:  # the smallest label spreads until nothing changes
        new = {a: min(want[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == want:
            break
        want = new
    assert len(set(want.values())) < 150
    assert {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows), 4, 4).collect()} == want


def test_near_duplicates_name_the_smallest_reachable_id(spark):
    words = [f"w{i}" for i in range(400)]
    base = " ".join(words)
    rows = [(5, base), (3, base.upper()), (9, " ".join(["new", *words[1:]])), (7, None), (8, ""), (2, "another text altogether")]
    got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows), 4, 8).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 7: 7, 8: 7, 2: 2}
