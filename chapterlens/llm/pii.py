"""Personal data: spans found by patterns, and further ones accepted by a classifier trained on weak labels.

E-mail addresses, IP addresses, card and phone numbers have strict patterns and
are always reported.  Access keys and named persons have none: broad patterns
propose candidates, and three kinds of labelers vote on each, for, against or
not at all: the shape of the text (a pattern), the words in it (a gazetteer) and
the words before it (context).  Expectation-maximisation estimates from all
candidates of the corpus how reliable each labeler is and how likely each
candidate is a true span.  Those likelihoods train a logistic classifier on the
votes and the features of a span, which decides on every candidate.

Votes and features are small codes, so the corpus is summed up in a table of
distinct codes and their counts, whose size does not depend on the number of
documents; the models are fitted to that table.

Null and empty texts have no spans.  Offsets count code points, ends exclusive.
Repeated rows get the same spans each time, an empty table gives no rows, and columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens.llm.texts import whole_texts

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("key", "person")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match can only begin where a run of digits begins, so the look-behind changes no result and keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+")
TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\b\.?"
TITLED = re.compile(rf"{TITLE} ")
NAME = r"[A-Z][^\W\d_]+(?:[-'’][A-Z][^\W\d_]+)?"
PERSON = re.compile(rf"\b{TITLE} {NAME}(?: {NAME})?|\b{NAME}(?: {NAME}){{1,2}}")
#: Common first names in English, German, French and Spanish.
FIRST_NAMES = set(
    "Ahmed Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carmen Carol"
    " Catherine Charles Christian Christine Christopher Claudia Daniel David Deborah Donald Edward Elena Elizabeth Emily Emma Eric"
    " Fatima Felix Fernando Francisco Frank François Gabriel George Hannah Hans Heather Helen Henry Isabel Isabelle Jacob Jacques"
    " James Jan Jane Javier Jean Jennifer Jessica Joachim John Jonathan Jorge Joseph José Juan Julia Jürgen Karen Karl Katharina"
    " Kevin Klaus Laura Lisa Louis Lucas Luis Manuel Marco Margaret Maria Marie Mark Markus Martin Mary Matthew María Michael Michel"
    " Miguel Mohammed Monika Nancy Nathalie Nicole Olivia Pablo Patricia Patrick Paul Pedro Peter Philippe Pierre Rachel Rebecca"
    " Richard Robert Ruth Samuel Sandra Sara Sarah Sebastian Simon Sofia Sophie Stefan Stephen Steven Susan Susanne Thomas Ursula"
    " Victoria William Wolfgang".split()
)

KEY_WORDS = re.compile(r"(?i)(?:token|secret|api[_ -]?key|password|passwd|credential|bearer)\W{0,4}$")
PERSON_WORDS = re.compile(r"(?i)(?:dear|contact|by|from|regards|signed|ask for)\W{1,3}$")
KEY_PREFIXES = ("sk-", "ghp_", "xox", "AKIA", "AIza")
#: Capital words that follow each other for other reasons are candidates only behind one of these, with nothing but a colon between.
INTRODUCTION = re.compile(r"(?i)\b(?:dear|contact|by|regards|signed|ask for|name|author|attn)(?::|,\n)? $")
#: Words in a candidate that speak against it: names of files and places in code, and roles that titles stand before.
NO_KEY = re.compile(r"(?i)test|example|version|release|[a-z]{12}")
NO_PERSON = re.compile(r"\b(?:President|Minister|Chairman|Speaker|Director)\b")

SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in time linear in the text."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans with strict patterns, by kind and then start."""
    if "@" in text:
        for start, end in find_emails(text):
            yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m.group())) <= 15:
                yield "phone", *m.span()


def _code(kind: int, votes: Iterable[int], features: Iterable[int]) -> int:
    """Kind, three votes (0 against, 1 none, 2 for) and two features (0 to 3) in one number."""
    code = kind
    for vote in votes:
        code = 3 * code + vote
    for feature in features:
        code = 4 * code + feature
    return code


def _decode(code: int) -> tuple[int, list[int], list[int]]:
    features, votes = [], []
    for _ in range(2):
        code, x = divmod(code, 4)
        features.append(x)
    for _ in range(3):
        code, x = divmod(code, 3)
        votes.append(x)
    return code, votes[::-1], features[::-1]


def candidates(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Possible spans of the added kinds with the code of their votes and features."""
    if DIGIT.search(text):
        for m in KEY.finditer(text):
            found = m.group()
            digits = len(DIGIT.findall(found))
            if digits == 0 or not found.strip("0123456789_-"):
                continue
            mixed = digits >= len(found) // 8 and len(set(found)) >= 10
            known = found.startswith(KEY_PREFIXES)
            votes = (
                2 if mixed else 0,
                2 if known else 0 if NO_KEY.search(found) else 1,
                2 if KEY_WORDS.search(text, max(0, m.start() - 24), m.start()) else 1,
            )
            yield "key", *m.span(), _code(0, votes, (min(3, len(found) // 16), min(3, 8 * digits // len(found))))
    for m in PERSON.finditer(text):
        words = m.group().split()
        titled, known, role = TITLED.match(m.group()), not FIRST_NAMES.isdisjoint(words), NO_PERSON.search(m.group())
        if not (titled or known) and (role or not INTRODUCTION.search(text, max(0, m.start() - 16), m.start())):
            continue
        votes = (
            2 if titled and len(words) == 3 else 1,
            0 if role else 2 if known else 1,
            2 if PERSON_WORDS.search(text, max(0, m.start() - 16), m.start()) else 1,
        )
        yield "person", *m.span(), _code(1, votes, (len(words), min(3, len(words[-1]) // 4)))


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each code occurs among the candidates of a task."""
    found = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            found.update(code for *_, code in candidates(text))
    yield pa.RecordBatch.from_pydict({"code": pa.array(found.keys(), pa.int32()), "n": pa.array(found.values(), pa.int64())})


def all_spans(text: str, accepted: set[int]) -> list[tuple[str, int, int]]:
    """Strict spans, then candidates whose code is accepted."""
    return [*base_spans(text), *(span for *span, code in candidates(text) if code in accepted)]


def _find(batches: Iterator[pa.RecordBatch], accepted: set[int]) -> Iterator[pa.RecordBatch]:
    """Spans of each text."""
    for batch in batches:
        spans = [
            [dict(zip(("kind", "start", "end"), span)) for span in all_spans(text, accepted)]
            for text in batch["text"].to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(spans, pa.list_(ARROW_SPAN))], names=["doc_id", "spans"]
        )


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Likelihood that each row of votes is a true span, by expectation-maximisation.

    Each labeler has its own chance of each vote for true and for false spans.
    The first estimate is the mean vote; pseudo-counts keep chances off 0 and 1.
    """
    truth = np.clip(votes.mean(axis=1) / 2, 0.05, 0.95)
    trust = max(1.0, counts.sum() / 10)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, weight in enumerate((counts * (1 - truth), counts * truth)):
            log[:, side] = math.log(weight.sum() + 1)
            for labeler in range(votes.shape[1]):
                # A labeler is taken to be better than chance: its votes start with counts in its favour, a share of all.
                favour = np.array((2, 2, 0.5) if side == 0 else (0.5, 2, 2)) * trust
                chance = np.bincount(votes[:, labeler], weight, 3) + favour
                log[:, side] += np.log(chance / chance.sum())[votes[:, labeler]]
        truth = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
    return truth


def fit_classifier(inputs: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic classifier for soft labels, by gradient descent with a small penalty."""
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (share * (guess - truth)) + 1e-4 * weights)
    return weights


def accepted_codes(counted: dict[int, int]) -> set[int]:
    """The codes that the classifier takes for true spans, given how often each occurs in the corpus."""
    accepted = set()
    for kind in range(len(ADDED_KINDS)):
        codes = sorted(code for code in counted if _decode(code)[0] == kind)
        if not codes:
            continue
        counts = np.array([counted[code] for code in codes], float)
        votes = np.array([_decode(code)[1] for code in codes])
        features = np.array([_decode(code)[2] for code in codes])
        truth = estimate_truth(votes, counts)
        inputs = np.column_stack([np.ones(len(codes)), votes - 1, np.eye(4)[features].reshape(len(codes), -1)])
        weights = fit_classifier(inputs, truth, counts)
        accepted |= {code for code, x in zip(codes, inputs @ weights) if x > 0}
    return accepted


def fit_to_corpus(docs: DataFrame) -> set[int]:
    """The codes of candidates to accept, from the votes on all candidates of the corpus."""
    counted = whole_texts(docs).mapInArrow(_count_codes, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return accepted_codes({row["code"]: row["n"] for row in counted.collect()})


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of each document: strict ones first, then accepted ones.

    The texts are read twice, for the votes and for the spans.
    """
    accepted = fit_to_corpus(docs)
    return whole_texts(docs).mapInArrow(lambda batches: _find(batches, accepted), SCHEMA)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in angle brackets; of overlapping spans, the first and longest."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += text[done:start], f"<{kind.upper()}>"
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind; null texts stay null."""
    accepted = fit_to_corpus(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask(text, all_spans(text, accepted)), na_action="ignore")

    return docs.withColumn("text", masked("text"))
