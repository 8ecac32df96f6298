"""Compresses vectors to a few bytes: product quantization in whole numbers, with pivots.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in the codebook of its place.  Codebooks start from the first vectors and
are improved in rounds of assigning and averaging.  All arithmetic is on whole
numbers, so results do not depend on the order of the rows.

The distances of every part to a few fixed pivots are computed once and stored.
By the triangle inequality, the difference between a part's and an entry's distance
to a pivot is a lower bound of their own distance.  Entries are tried in the order
of that bound, and one whose bound exceeds the best distance found is never tried.

Vectors that are null, empty or hold null, infinite or undefined numbers are
dropped, and so are those of another length than the first vector kept.  Repeated
rows are coded each for itself.  If the length is no multiple of the number of
parts, the last parts are one shorter.  Numbers so large that squared distances
would not fit into 64 bits count as the largest that do.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.workspace import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
PIVOTS = 3

#: The entries of each part's codebook, one a row.
Codebooks = list[np.ndarray]


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``numbers``, the scaled components rounded down, of each usable vector."""
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    kept = vectors.filter(usable)
    width = kept.orderBy("vec_id").select(F.size("embedding")).first()
    if width is None:
        return kept.select("vec_id", "label", F.array().cast("array<int>").alias("numbers"))
    most = int((2**62 / width[0]) ** 0.5) // 2
    number = f"cast(floor(greatest(least(x * double({scale}), double({most})), double(-{most}))) as int)"
    return kept.filter(F.size("embedding") == width[0]).select("vec_id", "label", F.expr(f"transform(embedding, x -> {number})").alias("numbers"))


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each entry."""
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first one, then always the one with the greatest sum of distances to those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        sums = np.sqrt(distances(entries, entries[chosen]).astype(float)).sum(axis=1)
        sums[chosen] = -1
        chosen.append(int(sums.argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry, the lower of equally near ones, and its squared distance, for each part."""
    between = np.sqrt(distances(entries, pivots).astype(float))
    bounds = np.zeros((len(parts), len(entries)))
    for i in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, i, None] - between[None, :, i]), out=bounds)
    # Stored distances are rounded to 32 bits; the bound gives way by more than that.
    bounds -= 1 + 1e-6 * (to_pivots.max(axis=1, keepdims=True) + between.max())
    bounds = np.maximum(bounds, 0) ** 2
    order = bounds.argsort(axis=1, kind="stable")
    best, number = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    open_rows = np.arange(len(parts))
    for turn in range(len(entries)):
        tried = order[open_rows, turn]
        within = bounds[open_rows, tried] <= best[open_rows]  # all later entries have greater bounds
        open_rows, tried = open_rows[within], tried[within]
        if not len(open_rows):
            break
        found = ((parts[open_rows] - entries[tried]) ** 2).sum(axis=1)
        better = (found < best[open_rows]) | (found == best[open_rows]) & (tried < number[open_rows])
        best[open_rows[better]], number[open_rows[better]] = found[better], tried[better]
    return number, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of an Arrow list column of equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _cut(matrix: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(matrix, parts, axis=1)


def with_pivot_distances(vectors: DataFrame, pivots: Codebooks) -> DataFrame:
    """The vectors with ``to_pivots``, the distances of all parts to the pivots of their place."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = _cut(_matrix(batch["numbers"], np.int64), len(pivots))
                found = np.sqrt(np.concatenate([distances(*pair) for pair in zip(parts, pivots)], axis=1).astype(float)).astype(np.float32)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(measure, f"{schema}, to_pivots array<float>")


def assign(batch: pa.RecordBatch, codebooks: Codebooks, pivots: Codebooks) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """The parts of the vectors, and the entry and error of each."""
    parts = _cut(_matrix(batch["numbers"], np.int64), len(codebooks))
    stored = _matrix(batch["to_pivots"], np.float64).reshape(len(batch), len(codebooks), -1)
    return parts, [nearest(parts[i], stored[:, i], codebooks[i], pivots[i]) for i in range(len(codebooks))]


def improved(vectors: DataFrame, codebooks: Codebooks, pivots: Codebooks) -> Codebooks:
    """The codebooks with each entry replaced by the mean, rounded down, of the parts assigned to it; unused ones stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in codebooks]
        for batch in batches:
            if len(batch):
                for total, part, (number, _) in zip(sums, *assign(batch, codebooks, pivots)):
                    np.add.at(total, number, np.column_stack([np.ones(len(part), np.int64), part]))
        rows = [(i, j, k, int(x)) for i, total in enumerate(sums) for j, row in enumerate(total) if row[0] for k, x in enumerate(row)]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["part", "entry", "place", "total"])

    found = vectors.mapInArrow(add_up, "part long, entry long, place long, total long")
    found = found.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(row.part, row.entry, row.place): int(row.total) for row in found}
    new = [book.copy() for book in codebooks]
    for (part, entry, place), total in totals.items():
        if place:
            new[part][entry, place - 1] = total // totals[part, entry, 0]
    return new


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks, Codebooks]:
    """The vectors with their distances to the pivots, the codebooks and the pivots."""
    first = vectors.orderBy("vec_id", "numbers").limit(entries).collect()
    codebooks = _cut(np.array([row.numbers for row in first], np.int64), parts)
    pivots = [choose_pivots(book) for book in codebooks]
    measured = materialize(with_pivot_distances(vectors, pivots), "vectors")
    for _ in range(rounds):
        codebooks = improved(measured, codebooks, pivots)
    return measured, codebooks, pivots


def encode(measured: DataFrame, codebooks: Codebooks, pivots: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an entry number for each part) and ``error``, the squared distance to what the code stands for."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, found = assign(batch, codebooks, pivots)
                numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint16 if len(codebooks[0]) > 256 else np.uint8)
                codes = pa.array([row.astype(row.dtype.newbyteorder(">")).tobytes() for row in numbers], pa.binary())
                errors = pa.array(sum(error for _, error in found))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, errors], names=["vec_id", "label", "code", "error"])

    kinds = dict(measured.dtypes)
    return measured.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """``vec_id``, ``label``, ``code`` and ``error`` of each usable vector, and the codebooks that decode them."""
    numbers = whole_vectors(vectors)
    if numbers.isEmpty():
        return numbers.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    measured, codebooks, pivots = train_codebooks(numbers, parts, entries, rounds)
    return encode(measured, codebooks, pivots), codebooks
