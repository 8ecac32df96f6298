"""Draws documents so that the sample resembles a target text (importance resampling).

Every run of words falls into one of ``BUCKETS`` buckets.  A bucket gains by
being more frequent in the target than in all documents; an array holds the
gains, and a document's weight is the mean over its runs.  Gumbel noise, drawn by
a hash of the document's id, makes the highest scores a random draw in which
documents of greater weight are more likely.  The draw is ordered by a distributed
radix sort.

A null text is an empty one and has no runs; its weight is 0.  Repeated rows
count as often as they occur and are ranked one after the other.  A document
without an id has no score and is never drawn.  Empty tables and columns other
than ``doc_id`` and ``text`` do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.llm.radix_sort import radix_ranks
from chapterlens.llm.texts import raw_texts
from chapterlens.workspace import materialize

BUCKETS = 10_000
#: Bytes of words in lower case; all others are spaces.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def text_buckets(text: bytes | None, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each run of up to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    hashes = list(map(crc32, words))
    for size in range(2, longest + 1):
        hashes += (crc32(b" ".join(words[i : i + size])) for i in range(len(words) - size + 1))
    return np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in raw_texts(batch["text"]):
                total += np.bincount(text_buckets(text, longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more likely in the target, each bucket seen once more than counted."""
    size = len(source)
    odds = (target + 1.0) * (source.sum() + float(size)) / ((source + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words``, ``weight`` and ``score`` of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in raw_texts(batch["text"]):
                found = text_buckets(text, longest, len(gains))
                words = len(found) if longest == 1 else len((text or b"").translate(WORD_BYTES).split())
                rows.append((len(found), words, int(gains[found].sum()) // max(1, len(found))))
            numbers = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, numbers)], names=["doc_id", "n_features", "n_words", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each document; a rank says that it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, the
    highest scores first and the smaller id first among equal ones.  Scores are
    counted before they are sorted, so only those that can be drawn are.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialize(score_documents(docs, gains, longest, seed), "scored")
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are whole thousandths of logarithms, so there are some ten thousand different ones at most.
    counts = sorted(scored.filter(able).groupBy("score").count().collect(), reverse=True)
    drawn = sum(row["count"] for row in counts) * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*COLUMNS)
    reached = np.cumsum([row["count"] for row in counts])
    least = counts[int(np.searchsorted(reached, drawn))].score
    high = able & (F.col("score") >= least)
    ranked = radix_ranks(scored.filter(high).withColumn("below", F.lit(counts[0].score) - F.col("score")), ["below", "doc_id"])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~F.coalesce(high, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*COLUMNS).union(rest.select(*COLUMNS))
