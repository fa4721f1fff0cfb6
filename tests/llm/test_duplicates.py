"""Exact and near duplicates against brute force, on small rows and on whole small tables."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from streamtables.llm import exact_dedup, near_dedup, queries
from streamtables.llm.components import components

DOCS = "doc_id long, text string, kept string, component_id int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts):
    """Rows with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], DOCS)


def exact_by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def near_by_hand(rows, percent, width):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = ({tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
                        or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = {}
    for i, shingles in sets.items():
        for shingle in shingles:
            holders.setdefault(shingle, []).append(i)
    for i, shingles in sets.items():
        for j in {j for s in shingles for j in holders[s] if j < i}:
            both = len(shingles & sets[j])
            if both * 100 >= (len(shingles) + len(sets[j]) - both) * percent:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def mixed_texts():
    """Made-up texts: random words, exact and near copies, empty, short and very long ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=4)) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two\vWORDS", "É", "é", "a b c d", "a b c d e"]
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(5, 120))
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(draw.choice([" ", "\n", "  "]).join(copy))
    texts += [" ".join(draw.choices(words, k=60_000))] * 2
    draw.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


def test_exact_duplicates_match_brute_force(spark, mixed_texts):
    got = exact_dedup.exact_duplicates(documents(spark, mixed_texts))
    assert rows_of(got, *got.columns) == exact_by_hand(mixed_texts)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (80, 4), (95, 3)])
def test_near_duplicates_match_brute_force(spark, mixed_texts, percent, width):
    got = near_dedup.near_duplicates(documents(spark, mixed_texts), percent, width)
    assert rows_of(got, *got.columns) == near_by_hand(mixed_texts, percent, width)


def test_link_between_two_members_that_no_bucket_end_shares(spark):
    """A chain in which neighbours are linked and the two ends are far apart."""
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[8 * i:8 * i + 120])) for i in range(30)]
    got = near_dedup.near_duplicates(documents(spark, chain))
    assert rows_of(got, *got.columns) == near_by_hand(chain, 80, 5)


def test_whole_tables_match_brute_force(spark, sf001):
    docs = [(r.doc_id, r.text) for r in
            spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    exact = queries.exact_duplicate_documents(spark, sf001)
    near = queries.near_duplicate_documents(spark, sf001)
    assert rows_of(exact, *exact.columns) == exact_by_hand(docs)
    assert rows_of(near, *near.columns) == near_by_hand(docs, 80, 4)


def test_empty_table_and_missing_ids(spark):
    none = documents(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    rows = documents(spark, [(None, "a b c d e f"), (4, "a b c d e f"), (None, "alone")])
    assert [(r.doc_id, r.keep_id, r.kept) for r in
            exact_dedup.exact_duplicates(rows).orderBy("doc_id", "keep_id").collect()] == [
        (None, None, True), (None, 4, False), (4, 4, True)]
    assert all(r.kept for r in near_dedup.near_duplicates(rows).collect())


def test_index_takes_later_documents_and_forgets_removed_texts(spark):
    first = exact_dedup.live_texts(documents(spark, [(1, "a"), (2, "A"), (3, "b")]))
    later = exact_dedup.live_texts(documents(spark, [(9, "a"), (5, "c")]), index=first,
                                   removed=documents(spark, [(3, "b")]))
    assert sorted((r.keep_id, r.copies) for r in later.collect()) == [(5, 1), (9, 3)]


def test_cuckoo_shard_grows_and_deletes():
    shard = exact_dedup.LiveTexts(buckets=2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys + keys[:100]):
        shard.add(key, i, 1)
    assert sorted(e[0] for e in shard) == sorted(keys)
    assert all(shard.filter.contains(int.from_bytes(k[:8], "big")) for k in keys)
    for key in keys[:2900]:
        shard.remove(key)
    assert sorted(e[0] for e in shard) == sorted(keys[2900:])
    assert sum(shard.filter.contains(int.from_bytes(k[:8], "big")) for k in keys[:2900]) < 20


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}}
