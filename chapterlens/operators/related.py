"""Books that share readers: the most similar ones of each book, exactly.

Two books are compared by the readers that they share.  Writing a row for every pair
of books of every reader would cost the square of a busy reader's books.
Instead, books are dealt into blocks, and a reader's list of books is sent once to
each block that holds one of them.  A task adds up the readers shared by the books of
its block and all others, and keeps the most similar ones.  A book with very many
readers is a block of its own whose readers are dealt over several tasks; their
counts are added up afterwards.  No task holds more than the counts of one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chapterlens.workspace import materialize

BLOCK_BOOKS = 16
#: Readers of one book whose lists go to one task.
PART_READERS = 100_000
#: Pairs of books that are counted together.
PAIRS_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 1_000_000

DEALT = "block long, part long, own array<long>, others array<long>, readers array<long>"
COUNTED = "book long, other long, common long, book_readers long, other_readers long"


def numbered_books(pairs: DataFrame) -> DataFrame:
    """``app_id``, ``book_id``, its distinct ``readers`` and ``number``, which counts from 0 in the order of app and book."""
    sizes = pairs.groupBy("app_id", "book_id").agg(F.count("*").alias("readers")).orderBy("app_id", "book_id")
    # The id holds the number of the partition above 33 bits for the row; partitions follow each other in order.
    stored = materialize(sizes.withColumn("at", F.monotonically_increasing_id()), "books")
    partition, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before, starts = 0, []
    for found in stored.groupBy(partition.alias("partition")).count().orderBy("partition").collect():
        starts.append((found.partition, before))
        before += found["count"]
    starts = pairs.sparkSession.createDataFrame(starts, "partition long, start long")
    return stored.withColumn("partition", partition).join(starts, "partition").select(
        "app_id", "book_id", "readers", (F.col("start") + row).alias("number")
    )


def _deal(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """For each reader and block, the reader's books in the block, and all of the reader's books."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["block", "part", "own", "others", "readers"])

    for some in batches:
        for draw, books, readers in zip(some["draw"].to_pylist(), some["books"], some["readers"]):
            books, readers = books.values.to_numpy(), readers.values.to_numpy()
            large = readers > PART_READERS
            block = np.where(large, -1 - books, books % blocks)
            part = np.where(large, draw % -(-readers // PART_READERS), 0)
            order = np.argsort(block, kind="stable")
            borders = np.flatnonzero(np.diff(block[order])) + 1
            for own in np.split(order, borders):
                rows.append((block[own[0]], part[own[0]], books[own], books, readers))
                size += len(books)
                if size > ROWS_AT_ONCE:
                    yield batch()
                    rows, size = [], 0
    yield batch()


class _Counts:
    """How many readers pairs of books share; a pair is one number."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, rows: pa.RecordBatch) -> None:
        """Count each of the reader's books in the block with each of the reader's books."""
        own, others = rows["own"], rows["others"]
        own_sizes, other_sizes = (column.value_lengths().to_numpy().astype(np.int64) for column in (own, others))
        own_starts, other_starts = (sizes.cumsum() - sizes for sizes in (own_sizes, other_sizes))
        own, others, readers = (column.flatten().to_numpy() for column in (own, others, rows["readers"]))
        pairs = own_sizes * other_sizes
        part = pairs.cumsum() // PAIRS_AT_ONCE
        for chosen in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(part)) + 1):
            row = np.repeat(chosen, pairs[chosen])
            at = np.arange(len(row)) - np.repeat(pairs[chosen].cumsum() - pairs[chosen], pairs[chosen])
            other = other_starts[row] + at % other_sizes[row]
            keys = own[own_starts[row] + at // other_sizes[row]] << 32 | others[other]
            self.parts.append((keys, np.ones(len(keys), np.int64), readers[other]))
            self.size += len(keys)
            if self.size > 2 * PAIRS_AT_ONCE:
                self.sum_up()

    def sum_up(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair once, in order, with its count and the readers of the second book."""
        keys, counts, readers = map(np.concatenate, zip(*self.parts))
        keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        result = keys, np.bincount(inverse, counts).astype(np.int64), readers[first]
        self.parts, self.size = [result], 0
        return result

    def result(self, k: int | None) -> pa.RecordBatch:
        """All pairs of different books, or the ``k`` most similar ones of each book."""
        keys, common, readers = self.sum_up()
        book, other = keys >> 32, keys & (1 << 32) - 1
        same = book == other  # every book is paired with itself, which tells its readers
        _, place = np.unique(book, return_inverse=True)
        columns = [x[~same] for x in (book, other, common, readers[same][place], readers)]
        if k is not None:
            book, other, common, own, readers = columns
            order = np.lexsort((other, -common, -common / (own + readers - common), book))
            starts = np.flatnonzero(np.diff(book[order], prepend=-1))
            rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
            columns = [x[order[rank < k]] for x in columns]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["book", "other", "common", "book_readers", "other_readers"])


def _count(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Shared readers by block; the rows of a block and part follow each other."""
    current, counts = None, None
    for batch in batches:
        block, part = batch["block"].to_numpy(), batch["part"].to_numpy()
        borders = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0)) + 1).tolist(), len(batch)]
        for start, end in zip(borders, borders[1:]):
            if end == start:
                continue
            if current != (block[start], part[start]):
                if counts:
                    yield counts.result(None if current[0] < 0 else k)
                current, counts = (block[start], part[start]), _Counts()
            counts.add(batch.slice(start, end - start))
    if counts:
        yield counts.result(None if current[0] < 0 else k)


def related_books(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books of the same app whose readers are most similar, for each book.

    ``pairs`` are the distinct ``app_id, book_id, reader_id``.  Similarity is the
    number of readers of both books over that of readers of at least one.  Equal ones
    are ordered by the readers of both, then by book id.
    """
    pairs = materialize(pairs, "book-readers")
    books = materialize(numbered_books(pairs), "numbered-books")
    blocks = max(1, -(-books.count() // BLOCK_BOOKS))
    entry = F.sort_array(F.collect_list(F.struct("number", "readers")))
    lists = pairs.join(books, ["app_id", "book_id"]).groupBy("app_id", "reader_id").agg(entry.alias("list")).filter("size(list) > 1")
    draw = F.pmod(F.xxhash64("reader_id"), F.lit(1 << 40))
    lists = lists.select(draw.alias("draw"), F.col("list.number").alias("books"), F.col("list.readers").alias("readers"))
    dealt = lists.mapInArrow(lambda batches: _deal(batches, blocks), DEALT)
    counted = dealt.repartition("block", "part").sortWithinPartitions("block", "part").mapInArrow(lambda batches: _count(batches, k), COUNTED)
    shared = counted.groupBy("book", "other", "book_readers", "other_readers").agg(F.sum("common").alias("common_readers"))
    union = F.col("book_readers") + F.col("other_readers") - F.col("common_readers")
    order = Window.partitionBy("book").orderBy(F.desc("similarity"), F.desc("common_readers"), "other")
    best = shared.withColumn("similarity", F.col("common_readers") / union).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    others = books.select(F.col("number").alias("other"), F.col("book_id").alias("other_book_id"))
    return best.join(books.withColumnRenamed("number", "book"), "book").join(others, "other").select(
        "app_id", "book_id", "rank", "other_book_id", "common_readers", "similarity"
    )
