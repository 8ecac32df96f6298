"""Ranks by a distributed radix sort: stable counting passes over the digits of a key, the last digit first.

Rows lie in blocks of at most ``BLOCK`` rows.  In each pass, the rows of every
digit are counted by block; sums over the smaller digits and the earlier blocks
give the place from which a block's rows of one digit go on, and each block then
sends its rows there.  A pass moves every row once, and no task ever holds more
than one block.  Each pass is stored, so a lost executor repeats part of a pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chapterlens.workspace import materialize

BLOCK = 1 << 19
DIGIT_BITS = 12


def _scatter(rows: pa.Table, begins: pa.Table, smaller: np.ndarray) -> pa.Table:
    """Send the rows of one block to their new places, past those with smaller digits and those of earlier blocks."""
    digits = rows["digit"].to_numpy()
    order = np.lexsort((rows["place"].to_numpy(), digits))
    digits = digits[order]
    firsts = np.flatnonzero(np.diff(digits, prepend=-1))
    start = smaller.copy()
    start[begins["digit"].to_numpy()] += begins["earlier"].to_numpy()
    places = start[digits] + np.arange(len(digits)) - np.repeat(firsts, np.diff(firsts, append=len(digits)))
    moved = rows.take(pa.array(order)).drop_columns(["block", "place", "digit"])
    return moved.append_column("block", pa.array(places // BLOCK)).append_column("place", pa.array(places % BLOCK))


def _pass(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable counting pass."""
    schema = rows.schema
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("rows"))
    totals = np.zeros(1 << DIGIT_BITS, np.int64)
    for row in counts.groupBy("digit").agg(F.sum("rows").alias("rows")).collect():
        totals[row.digit] = row.rows
    smaller = totals.cumsum() - totals
    earlier = F.sum("rows").over(Window.partitionBy("digit").orderBy("block")) - F.col("rows")
    begins = counts.select("digit", "block", earlier.alias("earlier"))
    moved = rows.groupBy("block").cogroup(begins.groupBy("block")).applyInArrow(lambda some, places: _scatter(some, places, smaller), schema)
    return materialize(moved, "counting-pass")


def radix_ranks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows with ``rank``, from 1, in ascending order of ``long`` columns without nulls, the most important one first.

    Only digits in which the least and the greatest value differ take a pass, so
    keys should not have both signs.  Rows with equal keys follow each other in no
    particular order.  An empty table stays empty.
    """
    number = F.monotonically_increasing_id()  # the number of the partition, then 33 bits for the row
    block, place = F.shiftright(number, BLOCK.bit_length() - 1), number % BLOCK
    rows = materialize(rows.select("*", block.alias("block"), place.alias("place")), "unsorted")
    bounds = rows.agg(*(edge(key) for key in keys for edge in (F.min, F.max))).first()
    if bounds[0] is None:
        return rows.select(*rows.columns[:-2], F.lit(0).cast("long").alias("rank"))
    for i, key in reversed(list(enumerate(keys))):
        differing = (bounds[2 * i] ^ bounds[2 * i + 1]) & (1 << 64) - 1
        for shift in range(0, differing.bit_length(), DIGIT_BITS):
            unsigned = F.col(key).bitwiseXOR(F.lit(-1 << 63))
            rows = _pass(rows, F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    return rows.select(*rows.columns[:-2], (F.col("block") * BLOCK + F.col("place") + 1).alias("rank"))
