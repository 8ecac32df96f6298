"""Language of a text by compression: the language whose sample helps most to shorten it.

For each language, pieces of labelled texts are put in a row and given to the
zstandard compressor as a raw dictionary.  A text is compressed once with each
dictionary, in blocks, so that all of a long text counts and not what it repeats
of itself.  The language with the smallest sum is the answer; of equal ones, the
more frequent language.  An answer is marked as rejected where its lead is so
small that it says little.  Only letters count, in lower case.

A sample holds at most ``PIECES`` pieces of ``PIECE_CHARS`` characters for a
language, taken from documents spread over all of those with that label.
Texts that are null or have no letter are ``und``; so are all texts if nothing
is labelled.  Repeated rows get the same answer each time, an empty table gives no
rows, and columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 256
PIECE_CHARS = 512
LEVEL = 9
#: Bytes that are compressed together.
BLOCK = 2000
#: Least certainty of an answer that is not rejected.
MIN_SCORE = 0.75
UNKNOWN = "und"
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def letters(text: str | None) -> str:
    """The words of a text in lower case; empty without any letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return words if regex.search(r"\p{L}", words) else ""


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A sample of each ``lang`` for documents with ``doc_id``, ``text`` and ``lang``, the most frequent language first."""
    usable = labelled.filter("lang is not null").filter(F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("docs")).collect()
    if not counts:
        return {}
    # Twice the documents needed are drawn by a hash of their ids; the first ones in the order of that hash are used.
    share = F.create_map(*(F.lit(x) for row in counts for x in (row.lang, 2 * PIECES / row.docs)))
    usable = usable.withColumn("draw", F.xxhash64("doc_id"))
    drawn = usable.filter(F.pmod("draw", F.lit(1 << 20)) <= F.element_at(share, F.col("lang")) * (1 << 20))
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.char_length("text") - PIECE_CHARS + 1)) + 1
    pieces = drawn.groupBy("lang", "draw").agg(F.min(F.substr("text", start.cast("int"), F.lit(PIECE_CHARS))).alias("piece"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    samples: dict[str, dict[str, None]] = {row.lang: {} for row in sorted(counts, key=lambda row: (-row.docs, row.lang))}
    for row in pieces.withColumn("place", order).filter(F.col("place") <= PIECES).orderBy("lang", "place").collect():
        samples[row.lang][letters(row.piece)] = None
    return {lang: " ".join(texts).encode() for lang, texts in samples.items()}


class LanguageModel:
    """A compressor for each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.compressors = {}
        for lang, sample in samples.items():
            words = zstandard.ZstdCompressionDict(sample.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its certainty: each byte by which another result is longer halves the odds of that language."""
        raw = letters(text).encode()
        if not raw or not self.compressors:
            return UNKNOWN, 0.0
        blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]
        sizes = {lang: sum(len(by.compress(block)) for block in blocks) for lang, by in self.compressors.items()}
        best = min(sizes, key=sizes.__getitem__)
        return best, 1 / sum(2.0 ** max(-1000, sizes[best] - size) for size in sizes.values())


def predict_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` from 0 to 1 and ``rejected`` for each document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(samples)
        for batch in batches:
            found = [model.predict(text) for text in batch["text"].to_pylist()]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array([x < MIN_SCORE for x in scores], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
