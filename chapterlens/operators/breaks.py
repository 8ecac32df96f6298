"""Stretches of steady daily value of each book, split by cumulative sums."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES, Rules

#: Values are counted in ten-thousandths.
UNIT = 10_000
#: Thousandths of the bound that steady values exceed in 5 of 100 cases.
BOUND = 1358


def steady_stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of whole numbers without a break.

    The sum of the first values is compared with what the mean would give.  All terms are
    multiplied out, so the comparison is exact.
    """
    found, left = [], [(0, len(values))]
    while left:
        start, end = left.pop()
        part, size = values[start:end], end - start
        sums = part.cumsum()
        apart = np.abs(size * sums[:-1] - np.arange(1, size) * sums[-1])
        cut = int(apart.argmax()) + 1 if size > 1 else 0
        spread = size * sum(value * value for value in part.tolist()) - int(sums[-1]) ** 2
        if cut and 1000**2 * int(apart[cut - 1]) ** 2 > BOUND**2 * size * spread:
            left += [(start + cut, end), (start, start + cut)]
        else:
            found.append((start, end))
    return found


def value_breaks(billed: DataFrame, first: dt.date, last: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per book, app and stretch of days with its mean ``daily_value``.

    ``billed`` are reads with ``is_paid``; days without any are worth nothing.  A
    book takes a few numbers a day to one task, however often it is read.
    """
    worth = F.when(F.col("is_paid"), int(rules.paid_rate * UNIT)).otherwise(int(rules.free_rate * UNIT))
    days = billed.where("book_id != ''").groupBy("book_id", "app_id", F.date_diff("ds", F.lit(first)).alias("day")).agg(F.sum(worth).alias("value"))
    books = days.groupBy("book_id", "app_id").agg(F.collect_list("day").alias("days"), F.collect_list("value").alias("values"))
    length = (last - first).days + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for book, app, at, worth in zip(*(batch[name].to_pylist() for name in ("book_id", "app_id", "days", "values"))):
                values = np.zeros(length, np.int64)
                values[at] = worth
                rows += [(book, app, start, end - 1, int(values[start:end].sum()), end - start) for start, end in steady_stretches(values)]
            names = ["book_id", "app_id", "start", "end", "total", "size"]
            kinds = [pa.string(), pa.string(), *[pa.int32()] * 2, *[pa.int64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=names)

    stretches = books.mapInArrow(split, "book_id string, app_id string, start int, end int, total long, size long")
    return stretches.select(
        "book_id", "app_id", F.date_add(F.lit(first), F.col("start")).alias("from_day"), F.date_add(F.lit(first), F.col("end")).alias("to_day"),
        (F.col("total") / (UNIT * F.col("size"))).alias("daily_value"),
    )
