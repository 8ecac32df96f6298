"""Classes of near duplicates by ProbMinHash, banding and exact verification.

A text is the set of its runs of five words.  Each run sends arrivals of a
Poisson process, and every arrival falls on one of ``REGISTERS`` registers.  The rate
is the run's weight, which is greater for long words, as these are rarer; it is the
same in every text, however often the text repeats the run.  A register keeps the run
that came first; two texts agree on a register with the probability Jaccard
similarity of their weighted sets.
Arrivals later than the slowest register are never needed, so they are made only
up to a time by which all registers are nearly sure to be taken, and later ones
in the rare other case.

Registers are hashed in bands.  Texts that agree on a band are dealt into parts of
bounded size.  In each part, registers are compared with those of a fixed number of
leaders, and the most similar pairs that join all texts of the part are kept; only
these few pairs are compared by their texts.  A link counts if the sets of five-word
runs have a Jaccard similarity of at least 0.8.  Linked texts form a class.  A second
turn deals the texts anew and looks for links between classes only.  These turns join
most copies with few comparisons.  At last, all texts of a band that are still in
different classes are compared, in pairs of blocks of bounded size, so no link is lost
between texts that share a band.  That costs the square of a band's texts only where
many of them are nearly, but not quite, similar enough.

Only texts that share a band with another are ever compared.  These are picked out where they
are read and stored once, so the other texts are never shuffled.

Exact copies are one text throughout.  Null and empty texts are copies of each
other.  A text of fewer than five words is a single run.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.llm.hashing import mix, shingle_hashes, word_borders
from chapterlens.llm.texts import raw_texts, whole_texts
from chapterlens.workspace import materialize

REGISTERS = 128
BAND_ROWS = 5
MIN_SIMILARITY = 0.8
#: Texts of a band that are compared with each other, about, and those among them that all others are compared with.
PART, LEADERS = 1024, 32
#: Times that the texts of a part are joined by different pairs, in each turn.
FORESTS = 2, 6
#: Standard deviations by which a pair may agree on fewer registers than expected before its texts are not compared.
SPREAD = 4
#: Bits of a bitmap as Spark makes them, bits for each id that is marked there, and bitmaps sent to every task: 64 MB at most.
BITMAP_BITS, BITS_PER_ID, MOST_BITMAPS = 32768, 16, 16384
STEP = np.uint64(0xD1342543DE82EF95)


def first_arrivals(runs: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The run that arrives first at each register."""
    until = registers * (math.log(registers) + 3) / weights.sum()
    while True:
        at_once = min(64, 4 + int(until * weights.sum() / len(runs)))
        times, places, found = [], [], []
        active, begun, number = np.arange(len(runs)), np.zeros(len(runs)), 1
        while len(active):
            numbers = np.arange(number, number + at_once, dtype=np.uint64) * STEP
            draws = mix(runs[active, None] ^ mix(numbers))
            waits = -np.log(((draws >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[active, None]
            arrivals = begun[active, None] + waits.cumsum(axis=1)
            row, column = np.nonzero(arrivals <= until)
            times.append(arrivals[row, column])
            places.append((draws[row, column] % np.uint64(registers)).astype(np.int64))
            found.append(runs[active[row]])
            begun[active] = arrivals[:, -1]
            active, number = active[arrivals[:, -1] <= until], number + at_once
        order = np.argsort(-np.concatenate(times), kind="stable")
        places = np.concatenate(places)[order]
        if len(np.unique(places)) == registers:
            first = np.zeros(registers, np.uint64)
            first[places] = np.concatenate(found)[order]  # of several, the last assignment stays: the earliest arrival
            return first
        until *= 2


def weighted_runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each different run of five words, and its weight."""
    runs, first = np.unique(shingle_hashes(text), return_index=True)
    starts, ends = word_borders(text)
    return runs, np.log2(1.0 + ends[np.minimum(first + 4, len(ends) - 1)] - starts[first])


def sketch(text: bytes) -> tuple[np.ndarray, bytes]:
    """A hash for each band of registers and a byte for each register; none for a text without words."""
    runs, weights = weighted_runs(text)
    if not len(runs):
        return np.zeros(0, np.int64), b""
    bands = REGISTERS // BAND_ROWS
    keys = np.arange(bands, dtype=np.uint64)
    first = first_arrivals(runs, weights)
    for row in first[: bands * BAND_ROWS].reshape(bands, BAND_ROWS).T:
        keys = mix(keys * STEP + row)
    return keys.view(np.int64), first.astype(np.uint8).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text, the keys of its bands and its registers."""
    for batch in batches:
        texts = raw_texts(batch["text"])
        digests = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
        bands, registers = zip(*map(sketch, texts)) if texts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(registers, pa.binary())],
            names=["doc_id", "digest", "bands", "registers"],
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each part; they come in order, and a part may go on in the next batch."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        band, part = batch["band"].to_numpy(), batch["part"].to_numpy()
        borders = [0, *(np.flatnonzero((np.diff(band) != 0) | (np.diff(part) != 0)) + 1).tolist()]
        for start, end in zip(borders, borders[1:]):
            yield batch.slice(start, end - start)
        rest = batch.slice(borders[-1])
    if rest is not None:
        yield rest


def joining_pairs(registers: np.ndarray, classes: np.ndarray, enough: float, forests: int) -> Iterator[tuple[int, int]]:
    """The most similar pairs that join all classes, as far as enough registers agree, ``forests`` times over.

    The first ``LEADERS`` texts are compared with all.
    """
    leading = registers[:LEADERS]
    agree = np.stack([(registers == leader).sum(axis=1) for leader in leading], axis=1)
    one, other = np.nonzero((agree >= enough) & (classes[:, None] != classes[: len(leading)]))
    once = one > other
    one, other = one[once], other[once]
    order = np.argsort(-agree[one, other], kind="stable")
    left = list(zip(one[order].tolist(), other[order].tolist()))
    names = classes.tolist()
    for _ in range(forests):
        joined: dict[int, int] = {}

        def root(name: int) -> int:
            while name in joined:
                if joined[name] in joined:
                    joined[name] = joined[joined[name]]
                name = joined[name]
            return name

        others = []
        for pair in left:
            a, b = root(names[pair[0]]), root(names[pair[1]])
            if a == b:
                others.append(pair)
            else:
                joined[a] = b
                yield pair
        left = others


def _candidates(batches: Iterator[pa.RecordBatch], least: float, forests: int) -> Iterator[pa.RecordBatch]:
    """Pairs of texts in the same part that may be similar enough."""
    enough = REGISTERS * least - SPREAD * math.sqrt(REGISTERS * least * (1 - least))
    for batch in _parts(batches):
        classes = batch["class_id"].to_numpy()
        if (classes != classes[:1]).any():
            registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            pairs = np.array(list(joining_pairs(registers, classes, enough, forests)), np.int64).reshape(-1, 2)
            ids = np.sort(batch["doc_id"].to_numpy()[pairs], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], names=["one", "other"])


def _similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts share enough of their runs."""
    for batch in batches:
        kept, runs = [], {}
        for name, column in ("one", "text"), ("other", "other_text"):
            for doc_id, text in zip(batch[name].to_pylist(), raw_texts(batch[column])):
                if doc_id not in runs:
                    runs[doc_id] = np.unique(shingle_hashes(text))
        for one, other in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
            a, b = runs[one], runs[other]
            common = 0
            if min(len(a), len(b)) >= least * max(len(a), len(b)):
                common = len(np.intersect1d(a, b, assume_unique=True))
            kept.append(common >= least * (len(a) + len(b) - common))
        yield batch.select(["one", "other"]).filter(pa.array(kept, pa.bool_()))


def candidate_pairs(members: DataFrame, turn: int, least: float) -> DataFrame:
    """Pairs of ``doc_id`` of different classes that share a band, dealt into parts in another way each turn."""
    draw = F.xxhash64("doc_id", "band", F.lit(turn))
    part = F.pmod(draw, F.ceil(F.col("count") / PART))
    dealt = members.select("band", part.alias("part"), draw.alias("draw"), "doc_id", "class_id", "registers")
    return dealt.repartition("band", "part").sortWithinPartitions("band", "part", "draw").mapInArrow(
        lambda batches: _candidates(batches, least, FORESTS[turn]), "one long, other long"
    ).distinct()


def _apart(classes: np.ndarray, blocks: np.ndarray, row: int) -> np.ndarray:
    """Which texts of a pair of blocks are to be compared with one of them."""
    return (classes != classes[row]) & ((blocks != blocks[row]) | (blocks == blocks[0]).all())


def _unusual(classes: np.ndarray) -> list[int]:
    """The texts outside the largest class; each pair of different classes has one of them."""
    names, counts = np.unique(classes, return_counts=True)
    return np.flatnonzero(classes != names[counts.argmax()]).tolist()


def _unsettled(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The texts of each pair of blocks that may be similar enough to one of another class."""
    enough = REGISTERS * least - SPREAD * math.sqrt(REGISTERS * least * (1 - least))
    for batch in _parts(batches):
        classes, blocks = batch["class_id"].to_numpy(), batch["block"].to_numpy()
        registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        chosen = np.zeros(len(classes), bool)
        for row in _unusual(classes):
            others = np.flatnonzero(_apart(classes, blocks, row))
            near = others[np.count_nonzero(registers[others] == registers[row], axis=1) >= enough]
            chosen[near] = True
            chosen[row] |= len(near) > 0
        if chosen.any():
            yield batch.select(["band", "part", "block", "doc_id", "class_id"]).filter(pa.array(chosen))


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that join the classes of each pair of blocks, from all pairs of texts of different classes."""
    for batch in _parts(batches):
        classes, blocks, ids = batch["class_id"].to_numpy().copy(), batch["block"].to_numpy(), batch["doc_id"].to_numpy()
        runs = [np.unique(shingle_hashes(text)) for text in raw_texts(batch["text"])]
        sizes = np.array(list(map(len, runs)))
        ends = sizes.cumsum()
        names, runs = np.unique(np.concatenate(runs), return_inverse=True)
        links = []
        for row in _unusual(classes):
            others = np.flatnonzero(_apart(classes, blocks, row))
            if len(others):
                own = np.zeros(len(names), bool)
                own[runs[ends[row] - sizes[row] : ends[row]]] = True
                common = np.add.reduceat(own[runs], ends - sizes, dtype=np.int64)[others]
                for other in others[common >= least * (sizes[row] + sizes[others] - common)]:
                    if classes[other] != classes[row]:
                        links.append(sorted((ids[row], ids[other])))
                        classes[classes == classes[other]] = classes[row]
        links = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["one", "other"])


def remaining_links(members: DataFrame, text: DataFrame, least: float) -> DataFrame:
    """Links between all texts that share a band and are in different classes."""
    mixed = members.groupBy("band").agg(F.ceil(F.count("*") / PART).alias("blocks"), F.min("class_id").alias("first"), F.max("class_id").alias("last"))
    dealt = members.join(mixed.filter("first != last").select("band", "blocks"), "band").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "band"), "blocks")
    ).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.least("block", "with") * F.col("blocks") + F.greatest("block", "with")
    dealt = dealt.select("band", part.alias("part"), "block", "doc_id", "class_id", "registers")
    unsettled = materialize(dealt.repartition("band", "part").sortWithinPartitions("band", "part").mapInArrow(
        lambda batches: _unsettled(batches, least), "band long, part long, block long, doc_id long, class_id long"
    ), "unsettled")
    return unsettled.join(text, "doc_id").repartition("band", "part").sortWithinPartitions("band", "part").mapInArrow(
        lambda batches: _links(batches, least), "one long, other long"
    ).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and the least ``class_id`` it is linked to, for pairs ``one`` < ``other``.

    In turn, each node links its larger neighbours to its least neighbour, then
    its smaller ones; every component ends as a star around its least member.
    Links are stored after each turn, so a lost executor costs one turn at most.
    """
    links = materialize(links, "links")
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("one", "other").cast("decimal(38,0)"))).first()
        if summary == state:
            return links.select(F.col("other").alias("doc_id"), F.col("one").alias("class_id"))
        state = summary
        both = links.union(links.select("other", "one")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("least"))
        larger = both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("least", F.col("near").alias("to")), F.struct("least", F.col("node").alias("to")))).alias("link")
        )
        links = materialize(smaller.select(
            F.col("link.least").alias("one"), F.col("link.to").alias("other")
        ).filter("one != other").distinct(), "links")


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is one of the different ``ids``, and a few others, without a shuffle of the rows.

    Every id sets a bit in one of several bitmaps, which are small enough to be sent to
    all tasks.  Beyond ``MOST_BITMAPS`` more of the other rows are kept.
    """
    bitmaps = min(MOST_BITMAPS, 1 + ids.count() * BITS_PER_ID // BITMAP_BITS)
    number = F.xxhash64("doc_id")
    bitmap, bit = F.pmod(number, F.lit(bitmaps)), F.pmod(F.shiftrightunsigned(number, 40), F.lit(BITMAP_BITS))
    marked = ids.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marked), bitmap == F.col("bitmap")).filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of the documents that it repeats, for each document."""
    sketches = materialize(whole_texts(docs).mapInArrow(_sketch, "doc_id long, digest binary, bands array<long>, registers binary"), "sketches")
    texts = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("registers").alias("registers")
        ), "texts"
    )
    members = texts.select("doc_id", F.explode("bands").alias("band"))
    members = members.join(members.groupBy("band").count().filter("count > 1"), "band")
    members = materialize(members.join(texts.select("doc_id", "registers"), "doc_id"), "members")
    text = materialize(likely_among(whole_texts(docs), members.select("doc_id").distinct()), "compared-texts")
    classes, compared = texts.select("doc_id", F.col("doc_id").alias("class_id")).limit(0), None

    def current() -> DataFrame:
        return members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))

    for turn in range(len(FORESTS)):
        pairs = candidate_pairs(current(), turn, min_similarity)
        compared = materialize(pairs.subtract(compared) if compared else pairs, "pairs")
        links = compared.join(text.toDF("one", "text"), "one").join(text.toDF("other", "other_text"), "other").mapInArrow(
            lambda batches: _similar(batches, min_similarity), "one long, other long"
        )
        classes = connected(links.union(classes.select("class_id", "doc_id")))
    classes = connected(remaining_links(current(), text, min_similarity).union(classes.select("class_id", "doc_id")))
    classes = texts.select("digest", "doc_id").join(classes, "doc_id", "left").select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    return sketches.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")
