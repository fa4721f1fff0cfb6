"""Language identification by compression.

A text is compressed once per language, each time with a zstandard dictionary
that is plain text of that language. The language whose dictionary gives the
smallest output is predicted. How much smaller it is than the runner-up is the
score; a narrow margin means that the text fits no language well. Long texts are
compressed in separate blocks: a dictionary saves about as much in each, so the
score does not shrink with length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 400  # distinct labelled texts drawn per language, on average
MIN_MARGIN = 0.002
UNKNOWN = "und"
LEVEL = 6
BLOCK_BYTES = 16 << 10
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and chr(b) not in " \t\n\x0b\x0c\r")


def plain(text: str) -> bytes:
    """Lower case, one kind of space, no ASCII digits or punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_SPACES, _NOT_LETTERS)


def learn_dictionaries(labelled: DataFrame, rows: int = SAMPLE_ROWS,
                       size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Per language, ``size`` bytes of text from a fixed random draw of about ``rows`` distinct texts.

    ``labelled`` has text and lang; rows where either is null, and texts without
    a letter, are not used.
    The draw depends on the texts alone, so it is the same on every run. The
    language with the most rows comes first.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    found = known.groupBy("lang", F.xxhash64("text").alias("hash")).count().groupBy("lang").agg(
        F.sum("count").alias("rows"), F.count("*").alias("texts")).collect()
    counts = {r["lang"]: r["rows"] for r in found}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for r in found for x in (r["lang"], rows / r["texts"])))
    texts: dict[str, list[bytes]] = {lang: [] for lang in counts}
    drawn = known.where(draw < share[F.col("lang")])
    for row in drawn.select("lang", F.substring("text", 1, size).alias("text")).distinct().orderBy(
            F.xxhash64("text", F.lit(1))).toLocalIterator():
        texts[row["lang"]].append(plain(row["text"]))
    common = sorted(texts, key=lambda lang: (-counts[lang], lang))
    return {lang: b" ".join(texts[lang])[:size] for lang in common if any(texts[lang])}


def compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries.values():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False))
    return out


def compressed_sizes(data: bytes, packers: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that ``data`` takes with each compressor, its blocks compressed apart."""
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, max(1, len(data)), BLOCK_BYTES)]
    return np.array([sum(len(p.compress(block)) for block in blocks) for p in packers])


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes],
                     min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with three more columns: lang_pred, lang_score and lang_accepted.

    lang_score is the share by which the best dictionary beats the second best
    (0 to 1; 1 if only one language is known). lang_pred is ``und``, with score
    0, for null texts, texts without a letter, and if no language is known; it
    is not accepted then, nor when its lead is below ``min_margin`` of the second
    best size. Sizes are whole bytes, so a lead counts as one byte more than it
    shows. Ties go to the first language of ``dictionaries``. Columns of those
    names in ``docs`` are replaced.
    """
    names = list(dictionaries)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packers = compressors(dictionaries)
        for texts in batches:
            best, scores, clear = [], [], []
            for text in texts:
                sizes = compressed_sizes(plain(text.as_py()), packers)
                at = int(sizes.argmin())
                second = np.delete(sizes, at).min() if len(sizes) > 1 else np.inf
                best.append(names[at])
                scores.append(float(1 - sizes[at] / second))
                clear.append(bool(second == np.inf or second - sizes[at] + 1 >= min_margin * second))
            yield pa.StructArray.from_arrays(
                [pa.array(best, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(clear, pa.bool_())], ["lang", "score", "clear"])

    rest = docs.drop("lang_pred", "lang_score", "lang_accepted")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not names:
        return rest.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0),
                                 "lang_accepted": F.lit(False)})
    predict = F.arrow_udf(run, "lang string, score double, clear boolean")
    found = predict(F.when(letters, F.col("text")).otherwise(""))
    return rest.withColumn("_found", found).select(
        *rest.columns,
        F.when(letters, F.col("_found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(letters, F.col("_found.score")).otherwise(0.0).alias("lang_score"),
        (letters & F.col("_found.clear")).alias("lang_accepted"))
