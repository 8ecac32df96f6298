"""Quality rules: counts of words, symbols and repeats, and divergence from the language.

Each document is reduced to two histograms: its characters by class and the
common words of its language.  Both are compared with a fixed reference for
running text, so a document's verdict doesn't depend on the others: the shares
of common words follow Zipf's law, in the order in which each language uses
them, and character classes differ little between languages in Latin script.  A
document goes when the sum of its two Jensen-Shannon distances is too large.
Short documents are judged by the plain counts alone, as their histograms are
noise.

Null and empty texts have no words and fail the plain counts.  A document with
a language that has no list here, or none at all, is compared with the mean of
the documents that share that value and pass the plain counts, on characters
only.  Repeated rows of other texts and other columns change nothing, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens.llm.texts import raw_texts, whole_texts
from chapterlens.workspace import materialize

#: The commonest words of each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on with as by at from this are or an be".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec ne se".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como es".split(),
    "it": "di e il la che in a un per è del non una sono con si da le i della al dei".split(),
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos".split(),
    "nl": "de van het een en in is dat op te zijn met voor niet die aan er om ook als dan maar".split(),
    "sv": "och i att det som en på är av för med den till inte har de ett om var jag men sig".split(),
}
WORD_BINS = 1 + max(map(len, COMMON_WORDS.values()))
#: Zipf's law: the commonest word is about every fifteenth, the next ones are a half, a third and so on as frequent.
COMMONEST_SHARE = 0.065
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Shares of characters in running text: small letters with accented ones, capitals, digits, white space, punctuation, symbols, others.
CLASS_SHARES = [0.775, 0.02, 0.01, 0.16, 0.025, 0.005, 0.005]
CLASS_BINS = len(CLASS_SHARES)
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: From so many words on, the histograms are compared.
MIN_WORDS_COMPARED = 40
#: Sum of both distances that a very long document may have; 1 / sqrt(words) is added, as short histograms are noisier.
MAX_DIVERGENCE = 0.4

SCHEMA = """doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, classes array<int>, common array<int>"""


def _character_classes() -> np.ndarray:
    """Class by byte; bytes that continue a character have the class after the last one."""
    table = np.full(256, 6)
    table[0x80:0xC0] = CLASS_BINS
    table[0xC3] = 0  # begins the accented letters of western languages
    table[:0x80] = 5
    for values, kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2),
                         (WHITE_SPACE, 3), (b".,;:?!'\"()-", 4)):
        table[list(values)] = kind
    return table


CLASS_OF_BYTE = _character_classes()
BIN_OF_WORD = {
    lang: {form.encode(): i for i, word in enumerate(words, 1) for form in (word, word.capitalize())}
    for lang, words in COMMON_WORDS.items()
}


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that stand in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and histograms of each text."""
    for batch in batches:
        rows = []
        lengths = pc.utf8_length(batch["text"]).to_pylist()
        for doc_id, lang, raw, length in zip(
            batch["doc_id"].to_pylist(), batch["lang"].to_pylist(), raw_texts(batch["text"]), lengths
        ):
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            classes = np.bincount(CLASS_OF_BYTE[np.frombuffer(raw, np.uint8)], minlength=CLASS_BINS + 1)
            common = [0] * WORD_BINS
            if bins := BIN_OF_WORD.get(lang):
                for k, n in Counter(map(bins.get, words)).items():
                    common[k or 0] += n
            rows.append((
                doc_id, lang, len(words), length - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
                len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
                classes[:CLASS_BINS].tolist(), common,
            ))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), _ARROW_TYPES)] if rows
            else [pa.array([], kind) for kind in _ARROW_TYPES],
            names=_NAMES,
        )


_NAMES = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"]
_ARROW_TYPES = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.list_(pa.int32()), pa.list_(pa.int32())]


def _shares(counts: Column) -> Column:
    """A histogram divided by its sum; all zero where the sum is zero."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance with logarithms to base 2, from 0 to 1."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def quality_verdicts(
    docs: DataFrame,
    min_words_compared: int = MIN_WORDS_COMPARED,
    max_divergence: float = MAX_DIVERGENCE,
) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for each document.

    The measured histograms are stored once in the shared folder: the references
    and the verdicts both read them, not the texts.
    """
    measured = materialize(whole_texts(docs, F.col("lang").cast("string")).mapInArrow(_measure, SCHEMA), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumns({
        "base_failed": failed, "classes": _shares(F.col("classes")), "common": _shares(F.col("common")),
    })
    known = F.coalesce(F.col("lang").isin(*COMMON_WORDS), F.lit(False))
    usable = measured.filter(~known & ~F.col("base_failed") & (F.col("n_words") >= min_words_compared))
    means = usable.groupBy(F.col("lang").alias("of_lang")).agg(
        F.array(*(F.avg(F.col("classes")[i]) for i in range(CLASS_BINS))).alias("class_means")
    )
    class_reference = F.when(known, F.array(*map(F.lit, CLASS_SHARES))).otherwise(F.col("class_means"))
    shares = [COMMONEST_SHARE / rank for rank in range(1, WORD_BINS)]
    compared = measured.join(means, F.col("lang").eqNullSafe(F.col("of_lang")), "left").withColumns({
        "class_distance": _distance(F.col("classes"), class_reference),
        "word_distance": F.when(known, _distance(F.col("common"), F.array(*map(F.lit, [1 - sum(shares), *shares])))).otherwise(0.0),
    })
    diverges = (F.col("n_words") >= min_words_compared) & (
        F.col("class_distance") + F.col("word_distance") > max_divergence + 1 / F.sqrt("n_words")
    )
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(diverges, F.lit(False))).alias("kept"), "class_distance", "word_distance",
    )
