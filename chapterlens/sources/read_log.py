"""Chapter-read log: raw text lines to typed columns.

A read-log line is ``\\x01``-separated: 21 header fields, a parameter bag and the
server time.  Lines with fewer than 23 fields (blank lines included) carry no
read and are skipped; fields after the 23rd are ignored.

Parsing is column expressions only, so Spark splits the work by input file
split and the parsed table can be stored partitioned by day for every later
job to prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens import config as C
from chapterlens.functions.text import param_map, split_keep_empty

FIELDS = "fields"


def split_lines(read_log: DataFrame) -> DataFrame:
    """``(ds, fields)`` for every line with at least 23 fields, repeats kept."""
    fields = split_keep_empty(F.col("line"), C.FIELD_SEP)
    return (
        read_log.select("ds", fields.alias(FIELDS))
        .where(F.size(F.col(FIELDS)) >= C.READ_LOG_MIN_FIELDS)
    )


def header(position: int) -> Column:
    """A header field of a split line, by 0-based position."""
    return F.get(F.col(FIELDS), position)


def params_text() -> Column:
    """The raw parameter bag of a split line."""
    return F.get(F.col(FIELDS), C.PARAMS_POSITION)


def ingest_read_log(read_log: DataFrame) -> DataFrame:
    """Parse raw lines into the 21 headers, a parameter map and the server time.

    Keys of the parameter map are trimmed, values are kept as they are, a bare
    key maps to '' and the last entry of a repeated key wins.
    """
    split = split_lines(read_log)
    headers = [header(i).alias(name) for i, name in enumerate(C.READ_LOG_HEADERS)]
    return split.select(
        "ds",
        *headers,
        param_map(params_text()).alias("params"),
        header(C.SERVER_TIME_POSITION).alias("server_time"),
    )


def write_parsed(parsed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store parsed lines as Parquet partitioned by day.

    With dynamic partition overwrite only the days present in ``parsed`` are
    replaced, so loading one day never touches the others.
    """
    (
        parsed.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds")
        .parquet(path)
    )
