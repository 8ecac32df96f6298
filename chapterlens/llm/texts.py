"""Helpers shared by the text operators."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENIZER_DIR = "TOKENIZER_DIR"


def whole_texts(docs: DataFrame, *others: str | Column) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and the other named columns, nothing else."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *others)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column."""
    return column.cast(pa.large_binary()).to_pylist()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one in the environment."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)
