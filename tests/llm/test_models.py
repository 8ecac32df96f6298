"""Language, resampling and vector codes, against plain restatements and held-out rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from chapterlens.llm import languages, queries, radix_sort, resampling, vector_codes
from tests.llm.rows import ODD, documents


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).filter("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").filter("lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 150
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.95 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)
    sure = [row for row in rows if not row.rejected]
    assert sum(row.lang == row.lang_pred for row in sure) >= 0.98 * len(sure)


def test_language_of_odd_texts(spark):
    rows = [(i, text, "en" if i % 2 else None) for i, text in enumerate([*ODD, "the cat and the dog", "12 34 --", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = languages.learn_languages(docs)
    assert list(samples) == ["en"]
    for row in languages.predict_languages(docs, samples).collect():
        text = rows[row.doc_id][1] or ""
        assert row.lang_pred == ("en" if any(char.isalpha() for char in text) else "und"), text
    assert languages.learn_languages(docs.limit(0)) == {}
    assert {row.lang_pred for row in languages.predict_languages(docs, {}).collect()} == {"und"}


def test_radix_ranks_equal_a_sort_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK", 64)
    pick = random.Random(1)
    rows = [(pick.randrange(9000), pick.choice([3, 5, 2**40, 7]), str(i)) for i in range(700)]
    table = spark.createDataFrame(rows, "first long, second long, name string").repartition(5)
    ranked = sorted(radix_sort.radix_ranks(table, ["first", "second"]).collect(), key=lambda row: row.rank)
    assert [row.rank for row in ranked] == list(range(1, 701))
    assert [(row.first, row.second) for row in ranked] == sorted(row[:2] for row in rows)
    assert {row.name for row in ranked} == {row[2] for row in rows}
    assert radix_sort.radix_ranks(table.limit(0), ["first"]).count() == 0


def plain_sample(docs, target, longest, percent=10):
    """The rows of ``resample``, restated for lists."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10000 for run in runs]

    source, aim = [0] * 10000, [0] * 10000
    for counts, texts in (source, [text for _, text in docs]), (aim, target):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + 10000) / ((s + 1) * (sum(aim) + 10000)))) for s, t in zip(source, aim)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gains[x] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    able = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(row[:5] for row in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_restatement(spark, sf0001, longest):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = [(row.doc_id, row.text) for row in docs.collect()] + [(10_000 + i, text) for i, text in enumerate(ODD)]
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    table = spark.createDataFrame([(*row, 1, 2) for row in texts], "doc_id long, text string, rank int, block int")
    found = resampling.resample(table, target, longest=longest, percent=30)
    assert sorted(map(list, found.collect()), key=lambda row: row[:4]) == plain_sample(texts, [row.text for row in target.collect()], longest, 30)


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    table = documents(spark, ["word " * 30] * 8)
    twice = table.union(table)
    assert sorted(row.rank for row in resampling.resample(twice, table, percent=50).collect() if row.rank) == list(range(1, 9))
    assert resampling.resample(table.limit(0), table).count() == 0
    assert {row.weight for row in resampling.resample(table, table.limit(0)).collect()} != {None}


def plain_codes(vectors):
    """Codes, errors and codebooks, restated for lists of equal length."""
    rows = sorted((vec_id, [math.floor(4096 * x) for x in vector]) for vec_id, vector in vectors)
    width = len(rows[0][1]) // 8
    parts = [[numbers[i * width : (i + 1) * width] for _, numbers in rows] for i in range(8)]
    books = [some[:16] for some in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(6):
        for i, book in enumerate(books):
            members = {}
            for part in parts[i]:
                members.setdefault(nearest(part, book)[1], []).append(part)
            books[i] = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else entry for j, entry in enumerate(book)]
    found = [[nearest(some[k], book) for some, book in zip(parts, books)] for k in range(len(rows))]
    codes = {rows[k][0]: (bytes(j for _, j in found[k]).hex(), sum(error for error, _ in found[k])) for k in range(len(rows))}
    return codes, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_vector_codes_equal_plain_restatement(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    usable = [row for row in table.collect() if row.embedding and all(x is not None and math.isfinite(x) for x in row.embedding)]
    codes, digest = plain_codes([(row.vec_id, row.embedding) for row in usable])
    found = queries.compressed_embeddings(spark, odd_dir).collect()
    assert {row.vec_id: (row.code, row.error) for row in found} == codes
    assert {row.codebooks_sha256 for row in found} == {digest}
    labels = {row.vec_id: row.label for row in usable}
    sums = {}
    for vec_id, (_, error) in codes.items():
        sums[labels[vec_id]] = sums.get(labels[vec_id], 0) + error
    assert {row.vec_id: row.label_error for row in found} == {vec_id: sums[labels[vec_id]] for vec_id in codes}


def test_vector_codes_of_odd_vectors(spark):
    # Made-up vectors: missing, broken, huge, repeated and of other lengths.
    vectors = [[0.5] * 16, [0.5] * 16, None, [], [None] * 16, [math.nan] * 16, [math.inf] * 16, [1e30] * 16, [1.0] * 8, [-0.25] * 16]
    rows = [(i, vector, None, "x") for i, vector in enumerate(vectors)] + [(0, [0.5] * 16, None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    codes, _ = vector_codes.compress_vectors(table)
    assert sorted((row.vec_id, row.error) for row in codes.collect()) == [(0, 0), (0, 0), (1, 0), (7, 0), (9, 0)]
    codes, books = vector_codes.compress_vectors(table.limit(0))
    assert codes.count() == 0 and books == []
