"""Removing every stretch of text that stands earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier, in
a document with a smaller id or before it in the same one.  Three steps keep the
work and the groups small:

1. Texts are cut into segments whose windows of ``LENGTH`` bytes share an anchor.
   Equal windows lie in segments with equal anchors, so an anchor that occurs once
   has no repeats.  Most of a corpus ends here.
2. Of equal segments, all but the first are repeats as a whole.
3. Different segments with the same anchor, as at the borders of a copied passage,
   can share some of their windows.  Their first copies are merged by their
   Burrows-Wheeler transforms, many anchors at a time.  An anchor with more than
   ``MAX_SEGMENTS`` different segments is too large for that, and its windows are
   grouped one by one.

Null and empty texts have no bytes.  Matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.llm.burrows_wheeler import join_texts, merge
from chapterlens.llm.hashing import stretch_hashes
from chapterlens.llm.segments import segments
from chapterlens.llm.texts import raw_texts, whole_texts
from chapterlens.workspace import materialize

LENGTH = 100
#: Different segments of an anchor that are merged together: at most 4 MB of text.
MAX_SEGMENTS = 20_000
#: Bytes merged at a time, so that the arrays of a turn stay in a processor's cache.
BLOCK_BYTES = 100_000
SPAN = "doc_id long, start int, end int"


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The segments of each text."""
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
        for doc_id, text in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"])):
            raw = np.frombuffer(text, np.uint8)
            anchors, starts, windows = segments(raw, length)
            if len(anchors):
                hashes = stretch_hashes(raw, starts, starts + windows + length - 1)
                for column, values in zip(columns, (
                    anchors.view(np.int64), hashes.view(np.int64), np.full(len(anchors), doc_id), starts, windows
                )):
                    column.append(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c), t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.int32(), pa.int32()))],
            names=["anchor", "segment", "doc_id", "start", "windows"],
        )


def _segment_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the chosen segments of each document."""
    for batch in batches:
        rows = [
            (s["anchor"], s["members"], doc_id, s["start"], text[s["start"] : s["start"] + s["windows"] + length - 1])
            for doc_id, text, chosen in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"]), batch["chosen"].to_pylist())
            for s in chosen
        ]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "members", "doc_id", "start", "text"]
        )


def repeated_windows(
    doc_ids: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each window of some segments that stands earlier in them."""
    half = len(texts) // 2
    shards = [join_texts(some) for some in (texts[:half], texts[half:]) if some]
    places, groups = merge(shards, length)
    sizes = np.array([len(text) + 1 for text in texts])
    firsts = sizes.cumsum() - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[places]
    offset = places - firsts[owner]
    whole = offset + length < sizes[owner]
    owner, offset, groups = owner[whole], offset[whole], groups[whole]
    documents, begins = doc_ids[owner], starts[owner] + offset
    order = np.lexsort((begins, documents, groups))
    later = order[1:][groups[order][1:] == groups[order][:-1]]
    return documents[later], begins[later]


def _merge_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows among rows in the order of their anchors."""
    held: list[pa.RecordBatch] = []

    def spans(rows: pa.Table) -> pa.RecordBatch:
        documents, begins = repeated_windows(
            rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64), rows["text"].to_pylist(), length
        )
        order = np.lexsort((begins, documents))
        documents, begins = documents[order], begins[order]
        first = np.ones(len(order), bool)
        first[1:] = (documents[1:] != documents[:-1]) | (begins[1:] > begins[:-1] + 1)
        last = np.roll(first, -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(documents[first], pa.int64()), pa.array(begins[first], pa.int32()),
             pa.array(begins[last] + length, pa.int32())],
            names=["doc_id", "start", "end"],
        )

    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        anchors = rows["anchor"].to_numpy()
        sizes = np.cumsum([len(text) for text in rows["text"].to_pylist()])
        done = 0
        for border in np.flatnonzero(anchors[1:] != anchors[:-1]) + 1:  # an anchor is never split
            if sizes[border - 1] - (sizes[done - 1] if done else 0) >= BLOCK_BYTES:
                yield spans(rows.slice(done, border - done))
                done = int(border)
        held = [rest for rest in rows.slice(done).combine_chunks().to_batches() if rest.num_rows]
    if held:
        yield spans(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` in bytes of stretches to remove; they may overlap."""
    cut = materialize(whole_texts(docs).mapInArrow(
        lambda batches: _cut(batches, length), "anchor long, segment long, doc_id long, start int, windows int"
    ), "segments")
    shared = materialize(cut.join(cut.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchor"), "shared")
    firsts = materialize(shared.groupBy("anchor", "segment").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.count("*").alias("copies")
    ), "firsts")
    copies = shared.join(firsts.filter("copies > 1").select("anchor", "segment", "first"), ["anchor", "segment"]).filter(
        "doc_id != first.doc_id or start != first.start"
    ).selectExpr("doc_id", "start", f"cast(start + windows + {length - 1} as int) as end")

    members = firsts.groupBy("anchor").agg(F.count("*").alias("members")).filter("members > 1")
    chosen = firsts.join(members, "anchor").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "members", "first.start", "first.windows")).alias("chosen")
    )
    texts = materialize(whole_texts(docs).join(chosen, "doc_id").mapInArrow(
        lambda batches: _segment_texts(batches, length), "anchor long, members long, doc_id long, start int, text binary"
    ), "segment-texts")
    merged = texts.filter(F.col("members") <= MAX_SEGMENTS).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _merge_segments(batches, length), SPAN
    )
    windows = texts.filter(F.col("members") > MAX_SEGMENTS).select(
        "anchor", "doc_id", "start", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)).alias("at")
    ).select(
        "anchor", F.md5(F.substring("text", F.col("at") + 1, F.lit(length))).alias("window"), "doc_id", (F.col("start") + F.col("at")).alias("start")
    )
    earliest = windows.groupBy("anchor", "window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    single = windows.join(earliest.filter("n > 1"), ["anchor", "window"]).filter(
        "doc_id != first.doc_id or start != first.start"
    ).selectExpr("doc_id", "start", f"cast(start + {length} as int) as end")
    return copies.union(merged).union(single)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes, removed bytes and runs, and what is left of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"]), batch["spans"].to_pylist()):
            kept, done, runs, removed = [], 0, 0, 0
            for span in sorted(spans or (), key=lambda s: s["start"]):
                if span["start"] > done or not runs:
                    runs += 1
                    kept.append(text[done : span["start"]])
                    done = span["start"]
                removed += max(0, span["end"] - done)
                done = max(done, span["end"])
            kept.append(text[done:])
            rows.append((doc_id, len(text), removed, runs, b"".join(kept)))
        types = (*[pa.int64()] * 4, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of each document."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return whole_texts(docs).join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
