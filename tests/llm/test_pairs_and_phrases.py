"""Similarity join, hard negatives and collocations against brute force."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from streamtables.llm import collocations, hard_negatives, jaccard_join, queries
from tests.llm.test_duplicates import LOWER, documents, mixed_texts, near_by_hand, rows_of

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def components_by_hand(rows, percent, width):
    return [row[:3] for row in near_by_hand(rows, percent, width)]


@pytest.mark.parametrize("percent, width", [(80, 5), (80, 2), (60, 1)])
def test_similar_documents_match_brute_force(spark, mixed_texts, percent, width):
    found = jaccard_join.similar_documents(documents(spark, mixed_texts), percent, width)
    assert rows_of(found, *COLUMNS) == components_by_hand(mixed_texts, percent, width)


def test_frequent_shingles_are_joined_in_pairs(spark, monkeypatch):
    """With every shingle frequent, only pairs of one class are index keys."""
    monkeypatch.setattr(jaccard_join, "RARE", 0)
    draw = np.random.default_rng(2)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(60):
        words = list(base)
        for at in draw.integers(0, 150, draw.integers(0, 8)):
            words[at] = f"x{draw.integers(3)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = jaccard_join.similar_documents(documents(spark, rows), 80, 3)
    assert rows_of(found, *COLUMNS) == components_by_hand(rows, 80, 3)


def test_any_two_similar_sets_share_a_key():
    draw = np.random.default_rng(5)
    for _ in range(400):
        n = int(draw.integers(4, 400))
        both = draw.integers(0, 2**63, n, dtype=np.uint64)
        own = draw.integers(0, 2**63, int(draw.integers(0, n // 5 + 1)), dtype=np.uint64)
        cut = int(draw.integers(0, len(own) + 1))
        a, b = np.unique(np.concatenate([both, own[:cut]])), np.unique(np.concatenate([both, own[cut:]]))
        if 100 * len(both) < 80 * len(np.union1d(a, b)) or len(a) == len(b) == len(both):
            continue
        frequent = np.sort(both[draw.random(n) < draw.random()])
        assert len(np.intersect1d(*(jaccard_join.index_keys(s, frequent, 80) for s in (a, b))))


def test_similar_documents_of_nothing(spark):
    assert jaccard_join.similar_documents(documents(spark, [])).count() == 0


def negatives_by_hand(vectors, labels):
    out, ids = [], np.arange(len(vectors))
    for a in range(0, len(vectors), 50):
        scores = vectors @ vectors[a]
        best = np.lexsort((ids, -scores))
        for p in [i for i in best if labels[i] == labels[a] and i != a][:5]:
            hard = [i for i in best if labels[i] != labels[a]
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(hard[:3], 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 200)
    draw = np.random.default_rng(8)
    vectors = draw.integers(-90, 90, (900, 70))  # codes of more than one word
    vectors[100:260] = vectors[100]  # ties
    vectors[300] = 0
    labels = draw.integers(0, 4, 900)
    df = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels))],
                               "vec_id long, vector array<long>, label long")
    found = hard_negatives.hard_negatives(df, df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == negatives_by_hand(vectors, labels)
    assert hard_negatives.hard_negatives(df.limit(0), df.limit(0)).count() == 0
    empty = df.selectExpr("vec_id", "array(0L, 0L)[0] AS x", "label").selectExpr(
        "vec_id", "filter(array(x), y -> false) AS vector", "label").limit(60)
    assert {r.negative_score for r in hard_negatives.hard_negatives(empty, empty.limit(1)).collect()} <= {0}


def test_negatives_of_the_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = {r.vec_id: r for r in rows if r.label is not None and r.embedding is not None
              and all(x is not None and np.isfinite(x) for x in r.embedding)}
    anchors = {r.anchor_id for r in queries.mined_negatives(spark, odd).collect()}
    assert anchors and anchors <= {i for i in usable if i % 50 == 0}


def phrases_by_hand(rows, longest, least, covered, top):
    counts, words_of = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1)
                                for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in candidates.items() for n in range(2, len(p))
                  for i in range(len(p) - n + 1) if 100 * a >= covered * f[p[i:i + n]]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words_of[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, top", [(3, 2, 40), (4, 3, 1000), (2, 1, 1000)])
def test_collocations_match_brute_force(spark, longest, least, top):
    draw = np.random.default_rng(longest)
    words = np.array(["new", "York", "city", "of", "the", "É", "a\x0bb", "x-y", "end.", "Stop!", "\t", ""])
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choice(words, draw.integers(0, 60)))) for _ in range(50)]
    rows = [(None if lang is None else str(lang), str(text)) for lang, text in rows] + [("en", None), ("en", "")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, rank int")
    found = collocations.collocations(docs, longest, least, 50, top)
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows, longest, least, 50, top)
    assert collocations.collocations(docs.limit(0)).count() == 0
