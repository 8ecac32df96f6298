"""Benchmark passages in documents, also with edits.

A document is lined up with a benchmark item wherever they have ten characters in
a row in common, and the texts next to those are compared, on the side where both
go on for longer.  So any part of an item can show that it is there, also when
its beginning is changed or the document begins inside it.  The CGK embedding,
a random walk over the characters that advances or repeats a character by a
random bit, turns the edit distance of two strings into a Hamming distance: after
an edit, two walks soon fall in step again.  A short walk tells most chance meetings
from passages.  For the others, texts that agree on all places of several of many
samples make a candidate, and each is verified by the exact edit distance to the best
matching stretch of the document.

Case and the amount of white space do not count.  Items of fewer than 20 characters
and null or empty texts match nothing; repeated items are reported under each id, and
repeated rows of a document once.  Without documents or items there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chapterlens.llm.hashing import BASE, mix
from chapterlens.llm.texts import whole_texts
from chapterlens.workspace import materialize

MIN_CHARS = 20
#: Edits allowed for each character of an item.
MAX_EDITS = 0.2
#: Items searched for in one pass over the documents; more take further passes.
ITEMS_A_PASS = 10_000
#: Random walks, steps of each, samples of each walk and places in a sample.
#: With 0.4 of the places equal, 98 of 100 windows agree on at least 3 of 128 samples of 3 places; with 0.1, 1 in 3,000.
WALKS, STEPS, SAMPLES, PLACES, LEAST_SAMPLES = 4, 320, 32, 3, 3
#: Steps of the short walk, and the share of them that must meet the same characters.
SHORT_STEPS, SHORT_SHARE = 64, 0.2
#: Documents whose windows are embedded together.
DOCS_AT_ONCE = 500
ANCHOR = 10
#: The same for Chinese, Japanese and Korean, whose characters begin at this code point.
DENSE_ANCHOR, DENSE_FROM = 4, 0x2E80
#: Within a longer common run, texts are compared again after so many characters.
STRIDE = 48
#: Bits of a hash by which most runs are told to be in no item.
BITS = 22


def plain(text: str) -> str:
    """The text in lower case with single spaces."""
    return " ".join(text.lower().split())


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def run_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash for each run of ``ANCHOR`` characters, or of ``DENSE_ANCHOR`` where a character is a syllable or word."""
    chars = chars.astype(np.uint64)
    count = max(0, len(chars) - ANCHOR + 1)
    total = np.zeros(count, np.uint64)
    for i in range(ANCHOR):
        total = (total + chars[i : i + count]) * np.uint64(BASE)
        if i == DENSE_ANCHOR - 1:
            short = total
    dense = chars >= DENSE_FROM
    if dense.any():
        total = np.where(np.all([dense[i : i + count] for i in range(DENSE_ANCHOR)], axis=0), short, total)
    return mix(total)


def embed(windows: Sequence[bytes], advance: np.ndarray) -> np.ndarray:
    """The characters that one random walk meets in each window, by step.

    ``advance`` has a bit for each step and character; past its end a window begins again, so that every step tells texts apart.
    """
    width = len(advance) + 1
    chars = np.frombuffer(b"".join(((window or b"\0") * (width // max(1, len(window)) + 1))[:width] for window in windows), np.uint8)
    at = np.arange(len(windows)) * width
    met = np.empty((len(advance), len(windows)), np.uint8)
    for step, bits in enumerate(advance):
        met[step] = chars[at]
        at += bits[met[step]]
    return met


class Padded:
    """Texts in one array of bytes, one for each character, with zeros between them in which a short walk ends."""

    def __init__(self, texts: list[np.ndarray]):
        gap = np.zeros(SHORT_STEPS, np.uint8)
        self.chars = np.concatenate([gap, *(part for text in texts for part in ((text & 0xFF).astype(np.uint8), gap))])
        sizes = np.array([len(text) for text in texts], np.int64)
        self.ends = (sizes + SHORT_STEPS).cumsum()
        self.starts = self.ends - sizes


def in_step(texts: Padded, here: np.ndarray, items: Padded, there: np.ndarray, way: np.ndarray, advance: np.ndarray) -> np.ndarray:
    """Whether short walks from places in texts and in items meet the same characters often enough; ``way`` is 1 or -1."""
    same, steps = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
    for bits in advance[:SHORT_STEPS]:
        one, other = texts.chars[here], items.chars[there]
        inside = (one > 0) & (other > 0)
        same += inside & (one == other)
        steps += inside
        here, there = here + way * bits[one], there + way * bits[other]
    return (same >= SHORT_SHARE * steps) | (steps < SHORT_STEPS // 4)


def edit_distance(pattern: str, text: str, limit: int | None = None) -> int:
    """Least edits between a pattern and any stretch of a text, by bit-parallel dynamic programming.

    With a limit, a greater result may be too great, as the search then ends early.
    """
    size = len(pattern)
    everything, last = (1 << size) - 1, 1 << size - 1
    equal: dict[str, int] = {}
    for i, char in enumerate(pattern):
        equal[char] = equal.get(char, 0) | 1 << i
    more, less, edits = everything, 0, size
    best = size
    limit = size if limit is None else limit
    for left, char in zip(range(len(text), 0, -1), text):
        if edits - left > limit:
            break
        same = equal.get(char, 0)
        across = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(across | more) & everything, more & across
        edits += bool(up & last) - bool(down & last)
        best = min(best, edits)
        up, down = up << 1 & everything, down << 1 & everything
        vertical = same | less
        more, less = down | ~(vertical | up) & everything, up & vertical
    return best


class PassageIndex:
    """Items by their runs of characters."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS, seed: int = 7):
        self.items = [(item_id, short) for item_id, text in items if len(short := plain(text)) >= MIN_CHARS]
        self.max_edits = max_edits
        random = np.random.default_rng(seed)
        self.walks = random.integers(0, 2, (WALKS, STEPS, 256), np.int64)
        self.samples = random.integers(0, STEPS, (WALKS, SAMPLES, PLACES))
        chars = [characters(item) for _, item in self.items]
        self.padded = Padded(chars)
        # An item that repeats a run, such as a long row of dashes, has it once.
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for item in chars:
            for lists, found in zip((hashes, places), np.unique(run_hashes(item), return_index=True)):
                lists.append(found)
        runs = np.concatenate(hashes)
        order = np.argsort(runs, kind="stable")
        #: Hashes of all runs in order, and the item and place of each.
        self.runs = runs[order]
        self.numbers = np.repeat(np.arange(len(chars)), list(map(len, hashes[1:])))[order]
        self.places = np.concatenate(places)[order]
        self.known = np.zeros(1 << BITS, bool)
        self.known[runs >> np.uint64(64 - BITS)] = True

    def sample(self, windows: Sequence[bytes]) -> np.ndarray:
        """Characters by window, sample and place."""
        return np.concatenate([embed(windows, walk)[places] for walk, places in zip(self.walks, self.samples)]).transpose(2, 0, 1)

    def meetings(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of items and the places of a common run in the text and in the item."""
        hashes = run_hashes(chars)
        here = np.flatnonzero(self.known[hashes >> np.uint64(64 - BITS)])
        # A run that a text repeats without end counts once in ``STRIDE`` characters.
        here = here[np.sort(np.unique(hashes[here] ^ mix((here // STRIDE).astype(np.uint64)), return_index=True)[1])]
        first, last = (np.searchsorted(self.runs, hashes[here], side) for side in ("left", "right"))
        counts = last - first
        here = np.repeat(here, counts)
        rows = np.arange(len(here)) + np.repeat(first - (counts.cumsum() - counts), counts)
        numbers, places = self.numbers[rows], self.places[rows]
        order = np.lexsort((here, here - places, numbers))
        numbers, here, places = numbers[order], here[order], places[order]
        begins = np.ones(len(here), bool)
        begins[1:] = (np.diff(numbers) != 0) | (np.diff(here) != 1) | (np.diff(places) != 1)
        begins |= places % STRIDE == 0
        return numbers[begins], here[begins], places[begins]

    def likely(self, chars: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
        """Number of a text and of an item, and the places of a common run, where a short walk beside the run stays in step."""
        found = [self.meetings(text) for text in chars]
        docs = np.repeat(np.arange(len(found)), [len(numbers) for numbers, _, _ in found])
        numbers, here, places = map(np.concatenate, zip(*found))
        texts, sizes = Padded(chars), np.array(list(map(len, chars)))
        item_sizes = self.padded.ends - self.padded.starts
        forward = np.minimum(sizes[docs] - here, item_sizes[numbers] - places) - ANCHOR >= np.minimum(here, places)
        way, start = np.where(forward, 1, -1), np.where(forward, ANCHOR, -1)
        near = in_step(
            texts, texts.starts[docs] + here + start, self.padded, self.padded.starts[numbers] + places + start, way, self.walks[0]
        )
        return list(zip(*(x[near].tolist() for x in (docs, numbers, here, places))))

    def beside(self, text: str, number: int, i: int, at: int) -> tuple[bytes, bytes]:
        """What follows a common run in a text and an item, or what is before it, backwards, if that is longer."""
        item = self.items[number][1]
        before, after = min(i, at, STEPS), min(len(text) - i - ANCHOR, len(item) - at - ANCHOR, STEPS)
        if after >= before:
            i, at = i + ANCHOR, at + ANCHOR
            return text[i : i + after].encode(), item[at : at + after].encode()
        return text[i - before : i][::-1].encode(), item[at - before : at][::-1].encode()

    def find(self, texts: Iterable[str]) -> Iterator[dict[int, int]]:
        """For each text, the edits by the number of each item that it holds."""
        for some in batched(texts, DOCS_AT_ONCE):
            split = list(map(plain, some))
            found: list[dict[int, int]] = [{} for _ in split]
            for block in batched(self.likely(list(map(characters, split))), 5000):
                here, there = zip(*(self.beside(split[doc], *meeting) for doc, *meeting in block))
                agree = (self.sample(here) == self.sample(there)).all(axis=2).sum(axis=1) >= LEAST_SAMPLES
                for doc, number, start in sorted({(block[k][0], block[k][1], block[k][2] - block[k][3]) for k in np.flatnonzero(agree)}):
                    self.verify(split[doc], number, start, found[doc])
            yield from found

    def verify(self, text: str, number: int, start: int, found: dict[int, int]) -> None:
        """Note the edits if they are few enough; the item would begin at ``start``, which may lie before the text."""
        item = self.items[number][1]
        if found.get(number) == 0:
            return
        slack = 1 + int(self.max_edits * len(item))
        edits = edit_distance(item, text[max(0, start - slack) : max(0, start + len(item) + slack)], slack)
        if edits <= self.max_edits * len(item):
            found[number] = min(edits, found.get(number, edits))


def _search(docs: DataFrame, items: list[tuple[int, str]], max_edits: float) -> DataFrame:
    """Items of one pass in all documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items, max_edits)
        for batch in batches:
            rows = [
                (doc_id, index.items[number][0], edits)
                for doc_id, found in zip(batch["doc_id"].to_pylist(), index.find(batch["text"].to_pylist()))
                for number, edits in found.items()
            ]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "item_id", "edits"])

    return docs.mapInArrow(search, "doc_id long, item_id long, edits long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for each benchmark item that a document holds.

    The items come to the driver in blocks of ``ITEMS_A_PASS``, one at a time; what a block finds is stored.
    """
    texts = whole_texts(docs)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).filter("text is not null").distinct()
    found = [
        materialize(_search(texts, list(map(tuple, block)), max_edits), "leaks") for block in batched(items.toLocalIterator(), ITEMS_A_PASS)
    ]
    return reduce(DataFrame.union, found or [_search(texts, [], max_edits)]).groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits")
    )
