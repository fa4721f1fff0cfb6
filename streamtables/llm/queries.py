"""Jobs over the tables of a folder: documents, embeddings and labels.

Each function takes (spark, folder), applies one operator of this package to
the whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import (collocations, exact_dedup, hard_negatives, jaccard_join, language,
                              language_model, line_dedup, near_dedup, packing, quality,
                              segmentation, token_files, vector_search)
from streamtables.llm.batches import id_remainder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every text stays: the one with the largest doc_id."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 4-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, folder), percent=80, width=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _documents(spark, folder)
    held_out = id_remainder(4) == 2
    known = language.learn_dictionaries(docs.where(~held_out))
    return language.predict_language(docs, known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = _documents(spark, folder)
    held_out = id_remainder(5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 byte-level BPE tokens."""
    docs = _documents(spark, folder)
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, packing.most_pieces(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines that five or more documents share."""
    found = line_dedup.drop_repeated_lines(_documents(spark, folder))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back from them."""
    files = token_files.write_token_files(_documents(spark, folder),
                                          tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (spark.read.parquet(f"{folder}/embeddings.parquet").where(usable)
               .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
                   "embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector")))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    held_out = id_remainder(7) == 2
    found = language_model.score_texts(_documents(spark, folder), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def segmented_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Subword pieces of every document, and the digest of the text they decode to."""
    docs, model = _documents(spark, folder), tokenizer_file("piece_bpe_32k.model")
    decoded = segmentation.decode_documents(segmentation.encode_documents(docs, model), model)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that bind best, for each language."""
    return collocations.collocations(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their 5-word shingles."""
    return jaccard_join.similar_documents(_documents(spark, folder), percent=80, width=5)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth embedding.

    One label in seven is moved on by one, so that labels are as noisy as mined ones.
    """
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (spark.read.parquet(f"{folder}/embeddings.parquet").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")))
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
