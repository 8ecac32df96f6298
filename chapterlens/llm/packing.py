"""Packing documents into training sequences with minimum bin slack.

A document longer than a sequence is cut at the sequence length; the remainders
are packed by length alone.  For each window, the longest remaining piece is
set, and a bitset of reachable sums finds the pieces that fill the rest of the
window best.  The chosen lengths and counts are traced back and the same window
is repeated as often as the remaining pieces allow, so the plan has a bounded
number of patterns however many documents there are: planning needs only the
number of pieces of each length.

The pieces themselves stay distributed.  A piece's number among those of its
length, counted within one of ``GROUPS`` groups of documents and shifted by the
sizes of the groups before, tells its window and its place there.  Pieces as
long as a sequence, the most common ones, fill one alone and need no number.

Null and empty texts still have their end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chapterlens.llm.encoding import word_ids
from chapterlens.llm.texts import raw_texts, whole_texts
from chapterlens.workspace import materialize

SEQUENCE_TOKENS = 2048
GROUPS = 128
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@dataclass
class Pattern:
    """``repeats`` windows that each hold ``pieces``: pairs of length and count."""

    pieces: list[tuple[int, int]]
    repeats: int


def best_filling(counts: dict[int, int], room: int, targets: list[int]) -> dict[int, int]:
    """Counts by length of the pieces that fill the first target in reach, or else as much of ``room`` as can be.

    Bit ``i`` of ``reachable`` is set if some pieces sum up to ``i``.  A length
    enters in steps of doubling counts, so a step is one shift, and the bitset
    before each step is kept for tracing back.
    """
    reachable, steps = 1, []
    everything = (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            steps.append((length, step, reachable))
            reachable |= reachable << length * step & everything
            left, step = left - step, 2 * step
        if reachable >> targets[0] & 1:
            break
    at = next((t for t in targets if reachable >> t & 1), reachable.bit_length() - 1)
    chosen: dict[int, int] = {}
    for length, step, before in reversed(steps):
        if not before >> at & 1:
            at -= length * step
            chosen[length] = chosen.get(length, 0) + step
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that use up all pieces, given the number of pieces of each length.

    A sequence is padded to ``capacity`` unless its length is a power of two, so
    those lengths are targets too where a window can't be filled whole.
    """
    left, patterns = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        powers = [1 << k for k in reversed(range(capacity.bit_length())) if longest <= 1 << k < capacity]
        chosen = best_filling(rest, capacity - longest, [x - longest for x in (capacity, *powers)])
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in chosen.items())
        patterns.append(Pattern(sorted(chosen.items(), reverse=True), repeats))
        for length, n in chosen.items():
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
    return patterns


def places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """By length, a column for each pattern: number of its first piece, pieces a window, first window, first offset."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    window = 0
    for pattern in patterns:
        offset = 0
        for length, n in pattern.pieces:
            found.setdefault(length, []).append((used.get(length, 0), n, window, offset))
            used[length] = used.get(length, 0) + n * pattern.repeats
            offset += n * length
        window += pattern.repeats
    return {length: np.array(rows, np.int64).T for length, rows in found.items()}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` and is read twice, so it
    should be stored.  The groups' sizes, at most ``GROUPS`` times ``capacity``
    numbers, and the plan come to the driver.  Sequences of one whole piece are
    numbered after all others, with gaps.
    """
    grouped = pieces.where(F.col("length") < capacity).withColumn("piece_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(GROUPS)).cast("int"))
    sizes = grouped.groupBy("length", "piece_group").count().toArrow()
    table = np.zeros((capacity, GROUPS), np.int64)
    table[sizes["length"].to_numpy(), sizes["piece_group"].to_numpy()] = sizes["count"].to_numpy()
    first = table.cumsum(axis=1) - table
    patterns = plan_windows({i: int(n) for i, n in enumerate(table.sum(axis=1)) if n}, capacity)
    plan = places(patterns)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        rank = first[length, group] + number.to_numpy() - 1
        for size, rows in length.groupby(length).indices.items():
            start, each, window, offset = plan[size]
            k = np.searchsorted(start, rank[rows], "right") - 1
            windows, nth = np.divmod(rank[rows] - start[k], each[k])
            out[:, rows] = window[k] + windows, offset[k] + nth * size
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    number = F.row_number().over(Window.partitionBy("length", "piece_group").orderBy("doc_id", "start"))
    placed = grouped.withColumn("piece_number", number).withColumn("place", place("length", "piece_group", "piece_number"))
    whole = pieces.where(F.col("length") == capacity).select(
        *pieces.columns,
        (F.monotonically_increasing_id() + sum(pattern.repeats for pattern in patterns)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset").unionByName(whole)


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document, with the checksum of their ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(raw_texts(batch["text"]))):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return whole_texts(docs).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document and in a sequence."""
    return pack(materialize(cut_documents(docs, tokenizer_file, end_id, capacity), "pieces"), capacity)
