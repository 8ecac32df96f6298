"""The text operators applied to the tables of a data folder.

Every function reads whole tables and returns one lazy DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chapterlens.llm import near_duplicates as duplicates
from chapterlens.llm import token_matrices as matrices
from chapterlens.llm import languages, leaks, licences, packing, page_text, pii, quality, repeats, resampling, token_counts, vector_codes
from chapterlens.llm.texts import tokenizer_file
from chapterlens.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of each document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the personal data in each document, with a digest of the spans that have strict patterns."""
    found = pii.personal_data(read_table(spark, data_dir, "documents"))
    base = pii.of_kinds(F.col("spans"), *pii.BASE_KINDS)
    return found.select(
        "doc_id",
        *(F.size(pii.of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.page_texts(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document; a document that repeats no other is its own class."""
    return duplicates.duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the passage and the number of edits."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids with the borders of their segments."""
    return matrices.pack_token_matrices(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without stretches of 100 bytes or more that stand earlier."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them; the others are marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = languages.predict_languages(docs, languages.learn_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark; all have their scores."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding in eight codes of one byte, with its error, the error of all with its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
