"""Packing, token files, pieces, line removal and text models on small made-up rows."""

from __future__ import annotations

import functools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtables.llm import (language, language_model, line_dedup, packing, quality, queries,
                              segmentation, token_files, vector_search)
from streamtables.llm.tokens import encoder

ODD = [None, "", " ", "  two  spaces ", "don't\n\nstop", "É ß 日本語 𝄞", "<|endoftext|>", "x" * 3000,
       "same text", "same text", "a\r\n\tb 12.5", "Ünï code ﬁ " * 40, "word " * 9000]


@pytest.fixture
def odd_documents(spark):
    """Rows with columns whose names clash with those of results."""
    return spark.createDataFrame([(i * 7, t, 1, "x") for i, t in enumerate(ODD)],
                                 "doc_id long, text string, start int, ids string")


@functools.cache
def library(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(name, text, end):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    draw = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(draw.choices(" \n\taàéZ1.'s!|\x1f日́", k=draw.randint(1, 30)))
                                      for _ in range(3000)]
    got = encoder(queries.tokenizer_file(name)).encode(texts)
    assert [[*np.frombuffer(x, np.uint32), 0] for x in got] == [library_ids(name, t, 0) for t in texts]


def test_packed_pieces_cover_every_document_once(odd_documents):
    pieces = packing.document_pieces(odd_documents, queries.tokenizer_file("byte_bpe_50k.json"), 1)
    rows = packing.pack(pieces, 13, group_pieces=5).collect()
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i * 7), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), np.uint32).tolist()
        assert ids == library_ids("byte_bpe_50k.json", text, 1)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        ends = [0, *(a + n for a, n in own)]
        assert [a for a, _ in own] == ends[:-1] and ends[-1] <= 2048


def test_pieces_without_ids_are_packed_in_many_groups(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(60)], "doc_id long, text string")
    pieces = packing.document_pieces(docs, queries.tokenizer_file("byte_bpe_50k.json"), 1)
    rows = packing.pack(pieces, 60, group_pieces=10).collect()
    assert len(rows) == 60 and len({r.sequence_id % 6 for r in rows}) > 3


def test_long_documents_spread_over_groups(spark):
    docs = spark.createDataFrame([(i, f"{i} and so on " * 4000) for i in range(4)] + [(9, None)],
                                 "doc_id long, text string")
    most = packing.most_pieces(docs)
    pieces = packing.document_pieces(docs, queries.tokenizer_file("byte_bpe_50k.json"), 1)
    groups = -(-most // 10)
    rows = packing.pack(pieces, most, group_pieces=10).collect()
    assert len(rows) <= most and len({r.sequence_id % groups for r in rows}) > groups // 2
    assert packing.most_pieces(docs.limit(0)) == 0


def test_first_fit_decreasing_matches_a_plain_loop():
    draw = random.Random(2)
    sizes = [draw.randint(1, 100) for _ in range(500)]
    room, want = [100] * 500, {}
    for i in sorted(range(500), key=lambda i: -sizes[i]):
        at = next(b for b in range(500) if room[b] >= sizes[i])
        want[i] = (at, 100 - room[at])
        room[at] -= sizes[i]
    assert packing.first_fit_decreasing(sizes, 100) == [want[i] for i in range(500)]


def test_token_files_give_back_all_ids_in_order(odd_documents):
    files = token_files.write_token_files(odd_documents, queries.tokenizer_file("word_bpe_49k.json"), 2)
    start = 0
    for row, text in zip(token_files.read_token_files(files).orderBy("doc_id").collect(), ODD):
        ids = library_ids("word_bpe_49k.json", text, 2)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, np.uint32).tobytes())
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [0], [5] * 70, list(np.random.default_rng(1).integers(0, 70_000, 900))])
def test_wavelet_matrix_answers_as_a_list(ids):
    matrix = token_files.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.ids().tolist() == ids and [matrix[i] for i in range(len(ids))] == ids
    for token in {*ids[:5], 3, 1 << 20}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == len(places)
        assert [matrix.find(token, n) for n in range(len(places) + 1)] == [*places, -1]


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "A line of well over forty characters, shared by many"
    texts = [f"own {i}\n  {line.upper()}\t\n{line}\nshort" for i in range(5)] + [None, "", "é" * 39, "é" * 39]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.n_lines, r.n_dropped, bytes(r.text).decode()) for r in
           line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got == [*((4, 2, f"own {i}\nshort") for i in range(4)), (4, 0, texts[4]), (1, 0, ""), (1, 0, ""),
                   (1, 0, texts[7]), (1, 0, texts[8])]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_match_a_plain_count_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    draw = random.Random(5)
    lines = [f"line {i} " + "made up for the test " * 2 for i in range(60)] + ["short", "", "\t"]
    rows = [(draw.choice([None, *range(80)]), "\n".join(draw.choices(lines, k=draw.randint(0, 12))))
            for _ in range(120)]
    rows += [(None, lines[0])] * 3
    held: dict[str, list[int]] = {}
    for doc_id, text in rows:
        for line in {x.strip() for x in text.split("\n") if len(x.strip()) >= 40}:
            held.setdefault(line, []).append(-1 if doc_id is None else doc_id)
    want = []
    for doc_id, text in rows:
        own = -1 if doc_id is None else doc_id
        kept = [x for x in text.split("\n") if len(held.get(x.strip(), ())) < 5 or max(held[x.strip()]) == own]
        want.append((own, text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept)))
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, bytes(r.text).decode())
                  for r in got) == sorted(want)


def test_perfect_hash_numbers_each_key_once():
    a, b = np.random.default_rng(3).integers(0, 2**63, (2, 5000), dtype=np.uint64)
    a[:50] = 7  # equal first halves
    assert sorted(line_dedup.PerfectHash.build(a, b)(a, b)) == list(range(5000))


def test_pieces_are_those_of_the_library(odd_documents):
    from sentencepiece import SentencePieceProcessor

    file = queries.tokenizer_file("piece_bpe_32k.model")
    library_model = SentencePieceProcessor(model_file=file)
    encoded = segmentation.encode_documents(odd_documents, file)
    assert [np.frombuffer(r.ids, np.uint32).tolist() for r in encoded.orderBy("doc_id").collect()] == [
        library_model.encode(t or "") for t in ODD]
    decoded = segmentation.decode_documents(encoded, file)
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == [t or "" for t in ODD]
    assert segmentation.encode_documents(odd_documents.limit(0), file).count() == 0


def test_chunks_of_a_long_word_give_the_same_pieces():
    from sentencepiece import SentencePieceProcessor

    file, draw = queries.tokenizer_file("piece_bpe_32k.model"), random.Random(4)
    model, library_model = segmentation.pieces_of(file), SentencePieceProcessor(model_file=file)
    for n in (31, 200, 3000):
        text = "".join(draw.choices("abethings日本語𝄞▁ ", k=n))
        found = segmentation.solve(model, "▁" + text.replace(" ", "▁"), chunk=20)
        plain = [i for i in library_model.encode(text) if i not in model.id_bytes]
        assert [piece for _, _, piece in found if piece != segmentation.EDGE] == plain


def test_language_needs_a_clear_lead_at_every_length(spark):
    known = {"x": b"the cat sat on the mat " * 90, "y": b"der hund lief um das haus " * 90}
    texts = ["the cat sat", "the cat sat on the mat " * 3000, "".join(random.Random(1).choices("qjzkvw", k=60_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language.predict_language(docs, known, min_margin=0.002).orderBy("doc_id").collect()
    assert [r.lang_accepted for r in found] == [True, True, False]


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.integers(-400, 400, (700, 12))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.top_k(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    want = [(q, rank + 1, i, -s) for q in range(0, 700, 50) for rank, (s, i) in enumerate(
        sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:10])]
    assert [tuple(r) for r in got] == want
    assert vector_search.top_k(df.limit(0), df.limit(0)).count() == 0


def test_language_of_held_out_and_odd_texts(spark, sf001, odd_documents):
    found = queries.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    known = language.learn_dictionaries(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = language.predict_language(odd_documents, known).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows[:4]] == [True, True, True, False]
    assert all(0 <= r.lang_score <= 1 for r in rows)
    assert {r.lang_pred for r in language.predict_language(odd_documents, {}).collect()} == {"und"}


def test_language_of_very_long_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang in ('en', 'es')")
    words, draw = {}, random.Random(8)
    for row in docs.orderBy("doc_id").collect():
        words.setdefault(row.lang, []).extend((row.text or "").split())
    long = [(lang, " ".join(draw.choices(own, k=700_000))) for lang, own in words.items()]
    rows = language.predict_language(spark.createDataFrame(long, "lang string, text string"),
                                     language.learn_dictionaries(docs)).collect()
    assert [(r.lang_pred, r.lang_accepted) for r in rows] == [(r.lang, True) for r in rows]
    assert all(r.lang_score > 0.01 for r in rows)


def test_language_with_many_copies_of_few_texts_gets_a_dictionary(spark):
    rows = spark.range(60_000).selectExpr("concat('nur ein Text ', char(97 + id % 3)) as text", "'de' as lang")
    assert list(language.learn_dictionaries(rows)) == ["de"]


def test_quality_of_held_out_and_odd_texts(spark, sf001, odd_documents):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    rows = [(r.score, r.quality) for r in found.collect()]
    pairs = [a > b for a, good in rows if good for b, bad in rows if not bad]
    assert np.mean(pairs) > 0.95
    weights = quality.learn_quality(odd_documents, labels.limit(0))
    assert {r.quality_score for r in quality.score_quality(odd_documents, weights).collect()} == {0.5}


def test_labels_without_a_document_do_not_weaken_the_weights(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 3 = 0")
    own = quality.learn_quality(docs, labels.where("doc_id % 3 = 0"))
    assert np.abs(own).max() > 0
    assert quality.learn_quality(docs, labels) == pytest.approx(own)


def test_text_probabilities(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    words = {r.doc_id: [*r.text.encode().lower().split(), None] for r in docs}
    held_out = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, own in words.items() if i not in held_out for w in own)
    total = sum(counts.values())
    better = 0
    for row in queries.text_probabilities(spark, sf001).collect():
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        better += row.doc_id in held_out and row.score > row.base_score
    assert better > 0.9 * len(held_out)


def test_every_context_of_a_token_is_learned():
    tokens = language_model.Tokens.of([b"one two three four", b"two one"])
    own = np.array([language_model.END])
    vocabulary = language_model.Vocabulary(own, np.array([2]), own, np.array([0]),
                                           np.zeros(language_model.CLASSES, np.float32))
    weights = np.zeros((language_model.BUCKETS, language_model.CLASSES), np.float32)
    visits = np.zeros(language_model.BUCKETS, np.int64)
    language_model.learn(tokens, vocabulary, weights, visits)
    features = tokens.features()
    assert visits.sum() == features.size and weights[features].any(axis=2).all()


def test_scores_of_odd_texts_and_without_training_rows(odd_documents):
    for training in (F.lit(True), F.lit(False)):
        rows = language_model.score_texts(odd_documents, training).collect()
        assert len(rows) == len(ODD) and all(r.score <= 0 and r.n_tokens >= 1 for r in rows)


def test_whole_pipeline_keeps_document_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_pipeline_drops_copies_among_missing_and_repeated_ids(spark, tmp_path):
    import corpus_pipeline

    words = " ".join(f"w{i}" for i in range(200))
    rows = [(None, "alone"), (None, "same"), (None, "SAME"), (5, "twice"), (5, "twice"), (5, "other"),
            (None, words), (7, words + " more"), (7, "last")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    texts = ["alone", "last", "other", "same", "twice", words, words + " more"]
    assert sorted(r.text.lower() for r in exact.collect()) == sorted(texts)
    near = sorted(r.text.lower() for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert near[:5] == texts[:5] and len(near) == 6
