"""Binary token ids packed best fit decreasing.

Documents are encoded and cut into pieces of at most one row.  Each task packs
its own pieces, a block at a time: the longest piece first, each into the fullest
row that still has room for it.  A segment tree over the free space of rows finds
that row in logarithmic time.  Rows with much room left hand their pieces on to
the next block.  Nothing is shuffled, and no id is lost or repeated.

A row holds its ids as little-endian unsigned 32-bit numbers, padded with zeros,
the cumulative lengths of its segments from 0 on, and the places where positions
start again from 0.  A document's pieces are found by ``doc_ids`` and ``starts``.

Null and empty texts have their end token only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chapterlens.llm.encoding import word_ids
from chapterlens.llm.texts import raw_texts, whole_texts

ROW_TOKENS = 2048
#: Tokens that a task packs at once, and the share of a row from which it counts as full.
BLOCK_TOKENS = 4_000_000
FULL = 0.99
SCHEMA = """sequence_id long, input_ids binary, cumulative_lengths array<int>, position_resets array<int>,
    doc_ids array<long>, starts array<long>"""
ARROW_SCHEMA = pa.schema([
    ("sequence_id", pa.int64()), ("input_ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())),
    ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
])


@dataclass
class Piece:
    """Ids of a stretch of a document."""

    doc_id: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // 4


@dataclass
class Row:
    """Pieces that share a row, and the room left."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class RowsByRoom:
    """Open rows in the leaves of a segment tree by their room; an inner node counts the rows below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[Row]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def add(self, row: Row) -> None:
        """Put a row under its room."""
        self.rows[row.room].append(row)
        self._change(row.room, 1)

    def take(self, size: int) -> Row | None:
        """Remove the row with the least room that is enough, if there is one."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go up to where something lies further right
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        self._change(node - self.leaves, -1)
        return self.rows[node - self.leaves].pop()


def best_fit(pieces: list[Piece], capacity: int) -> list[Row]:
    """Rows with every piece, the longest set first."""
    tree = RowsByRoom(capacity)
    for piece in sorted(pieces, key=len, reverse=True):
        row = tree.take(len(piece)) or Row(capacity)
        row.pieces.append(piece)
        row.room -= len(piece)
        tree.add(row)
    return [row for rows in tree.rows for row in rows]


def split_rows(rows: list[Row], capacity: int) -> tuple[list[Row], list[Row]]:
    """Rows to write, and those with the most room, whose pieces wait for the next block: half a block of tokens at most."""
    waiting, tokens = [], 0
    for row in sorted(rows, key=lambda row: -row.room):
        tokens += capacity - row.room
        if row.room <= (1 - FULL) * capacity or tokens > BLOCK_TOKENS // 2:
            break
        waiting.append(row)
    kept = set(map(id, waiting))
    return [row for row in rows if id(row) not in kept], waiting


def _batch(rows: list[Row], first_id: int, capacity: int) -> pa.RecordBatch:
    """Rows as an Arrow batch with consecutive ids."""
    columns: list[list] = [[] for _ in ARROW_SCHEMA]
    for sequence_id, row in enumerate(rows, first_id):
        ends = [0]
        for piece in row.pieces:
            ends.append(ends[-1] + len(piece))
        ids = b"".join(piece.ids for piece in row.pieces).ljust(4 * capacity, b"\0")
        for column, value in zip(columns, (
            sequence_id, ids, ends, ends[:-1], [p.doc_id for p in row.pieces], [p.start for p in row.pieces]
        )):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def pack_token_matrices(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``capacity`` ids with the borders of their segments."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        words = word_ids(tokenizer)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(raw_texts(batch["text"]))):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    yield Piece(doc_id, at // 4, ids[at : at + 4 * capacity])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        block, tokens = [], 0

        def emit(rows: list[Row]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            for at in range(0, len(rows), 1000):
                yield _batch(rows[at : at + 1000], next_id, capacity)
                next_id += len(rows[at : at + 1000])

        for piece in pieces(batches):
            block.append(piece)
            tokens += len(piece)
            if tokens >= BLOCK_TOKENS:
                full, waiting = split_rows(best_fit(block, capacity), capacity)
                yield from emit(full)
                block = [piece for row in waiting for piece in row.pieces]
                tokens = sum(map(len, block))
        yield from emit(best_fit(block, capacity))

    return whole_texts(docs).mapInArrow(pack, SCHEMA)
