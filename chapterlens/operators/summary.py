"""The daily headline row per app: audience, active users and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES, Rules
from chapterlens.operators.audience import day_app_grid
from chapterlens.operators.revenue import per_user

def daily_summary(
    totals: DataFrame,
    revenue: DataFrame | None,
    dau: DataFrame,
    days: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per day of ``days`` and per summary app (reading apps and comics).

    Audience counts come from ``totals`` (0 when absent).  Reading apps get dau
    and revenue (0 when absent) and the score per active user (null at zero
    dau); the comic app has no revenue figures, so those are null.  With
    ``revenue`` None the totals carry a ``revenue`` column themselves.
    """
    grid = day_app_grid(days, rules.summary_apps)
    measures = ["ds", "app_id", "books", "readers", "chapter_reads"]
    if revenue is None:
        joined = grid.join(totals.select(*measures, "revenue"), ["ds", "app_id"], "left")
    else:
        joined = grid.join(totals.select(*measures), ["ds", "app_id"], "left").join(
            revenue.select("ds", "app_id", "revenue"), ["ds", "app_id"], "left"
        )
    joined = joined.join(dau.select("ds", "app_id", "dau"), ["ds", "app_id"], "left")
    reading = F.col("app_id").isin(*rules.reading_apps)
    dau_col = F.when(reading, F.coalesce(F.col("dau"), F.lit(0))).cast("bigint")
    revenue_col = F.when(reading, F.coalesce(F.col("revenue"), F.lit(0))).cast("bigint")
    return joined.select(
        "ds",
        "app_id",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("books", "readers", "chapter_reads")],
        dau_col.alias("dau"),
        revenue_col.alias("revenue"),
        per_user(revenue_col, dau_col).alias("per_user"),
    )
