"""Operators that look at one document at a time, against plain restatements and libraries."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import pytest

from chapterlens.llm import licences, packing, page_text, pii, quality, token_counts, token_matrices
from tests.llm.rows import LONG, ODD, documents, prose

ENCODER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
FRAGMENTS = ["a", "the", " ", "  ", "\n", "▁", "é", "é", "Σ", "中文", "##", "'s", "\xa0", "<|endoftext|>", "12", "ization", "😀", "A,", "word."]


def random_texts(parts, count, seed=3):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 14))) for _ in range(count)]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = ODD + random_texts(FRAGMENTS, 1500)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, texts), PIECES).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}


def test_packed_pieces_cover_each_document_once(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(ENCODER)
    texts = ODD + random_texts(FRAGMENTS, 300)
    rows = packing.pack_documents(documents(spark, texts), ENCODER).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    covered = Counter()
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece)) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in ids.items()}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_windows_are_filled_whole_where_lengths_allow():
    patterns = packing.plan_windows({1500: 10, 548: 3, 274: 14, 100: 1})
    full = sum(p.repeats for p in patterns if sum(length * n for length, n in p.pieces) == 2048)
    assert full == 10
    used = Counter()
    for p in patterns:
        used.update({length: n * p.repeats for length, n in p.pieces})
    assert used == {1500: 10, 548: 3, 274: 14, 100: 1}


def test_token_matrices_hold_every_id_once(spark):
    texts = ODD + random_texts(FRAGMENTS, 200)
    docs = documents(spark, texts)
    expected = {(r.doc_id, r.start): r.ids_crc32 for r in packing.pack_documents(docs, ENCODER).collect()}
    got = {}
    for r in token_matrices.pack_token_matrices(docs, ENCODER).collect():
        assert len(r.input_ids) == 4 * 2048 and r.position_resets == r.cumulative_lengths[:-1]
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            assert (doc_id, start) not in got
            got[doc_id, start] = zlib.crc32(r.input_ids[4 * a : 4 * b])
    assert got == expected


def plain_spans(text):
    """The strict kinds by their patterns as written, without any short cut."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m.group())]


def test_strict_personal_data_equals_its_patterns():
    # Made-up fragments of addresses and numbers.
    parts = ["@", ".", "a", "-", "1", "20", "+", " ", "(", "255", "4111111111111111", "é", "%"]
    for text in random_texts(parts, 20_000):
        assert list(pii.base_spans(text)) == plain_spans(text), text


def test_access_keys_are_learnt_from_their_context(spark):
    # Made-up keys: random hexadecimal digits after a telling word, and harmless long names.
    pick = random.Random(4)
    keys = ["".join(pick.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    texts = [f'{prose(i, 20)} token = "{key}" {prose(i + 1, 5)}' for i, key in enumerate(keys)]
    texts += [f"{prose(i, 20)} see release_notes_version_{i} now" for i in range(40)] + ODD
    found = {r.doc_id: r.spans for r in pii.personal_data(documents(spark, texts)).collect()}
    assert all([texts[i][s.start : s.end] for s in found[i]] == [key] for i, key in enumerate(keys))
    assert not any(found[i] for i in range(40, 80))
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(documents(spark, texts)).collect()}
    assert masked[80] is None and masked[88] == LONG and "<KEY>" in masked[0] and keys[0] not in masked[0]


def test_persons_without_a_title_and_long_keys_are_found(spark):
    # Made-up names, keys and harmless look-alikes.
    pick = random.Random(9)
    key = "".join(pick.choice("abcdefABCDEF0123456789") for _ in range(700))
    found = {
        "Contact: John Smith for details": "John Smith", "a story by Maria Garcia": "Maria Garcia", "so Dr. Jane Doe said": "Dr. Jane Doe",
        f'token = "{key}" end': key, "we saw The Long River there": None, "signed by President Lincoln Park": None,
        "see release_notes_version_12_and_more now": None,
    }
    texts = [text for text in found for _ in range(20)]
    for row in pii.personal_data(documents(spark, texts)).collect():
        text = texts[row.doc_id]
        assert [text[s.start : s.end] for s in row.spans] == ([found[text]] if found[text] else []), text


def test_quality_counts_and_verdicts(spark):
    good = [prose(i, 200) for i in range(60)]
    shouted = " ".join(f"{w.upper()}!!" for w in prose(99, 200).split())
    texts = [*ODD, *good, shouted, "one two three four five one two three four five", "a b\na b\n\n \nc"]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[len(ODD) + i].kept for i in range(60))
    assert not rows[len(texts) - 3].kept and not rows[len(texts) - 3].base_failed
    repeated, lines = rows[len(texts) - 2], rows[len(texts) - 1]
    assert (repeated.n_words, repeated.n_repeat_words, repeated.base_failed) == (10, 10, True)
    assert (lines.n_words, lines.word_chars, lines.n_dup_lines) == (5, 5, 1)
    assert (rows[0].n_words, rows[0].base_failed, rows[0].kept) == (0, True, False)


#: Plain paragraphs written for the tests.
PARAGRAPHS = {
    "en": """The old mill stands at the end of the valley, where the road turns to the north and the river is at its widest.
        It was built by a family of weavers, and for a hundred years it was the only place for miles that had work in the winter.
        Today it is a museum, and on a good day it has more visitors than the village has people.""",
    "fr": """Le vieux moulin se trouve au bout de la vallée, où la route tourne vers le nord et où la rivière est la plus large.
        Il a été construit par une famille de tisserands, et pendant cent ans c'était le seul endroit de la région qui donnait
        du travail en hiver. Le moulin est maintenant un musée, et les visiteurs viennent de tout le pays pour le voir.""",
    "de": """Die alte Mühle steht am Ende des Tals, wo die Straße nach Norden abbiegt und der Fluss am breitesten ist. Sie wurde von
        einer Familie von Webern gebaut und war in der Gegend hundert Jahre lang der einzige Ort, der im Winter Arbeit hatte.
        Heute ist die Mühle ein Museum, und an guten Tagen hat sie mehr Besucher als das Dorf Einwohner.""",
    "es": """El viejo molino está al final del valle, donde la carretera gira hacia el norte y el río es más ancho. Lo construyó una
        familia de tejedores, y durante cien años fue el único lugar de la zona que daba trabajo en el invierno. Hoy el molino
        es un museo, y en los días buenos tiene más visitantes que habitantes tiene el pueblo.""",
    "it": """Il vecchio mulino si trova alla fine della valle, dove la strada gira verso il nord e il fiume è più largo. Fu costruito
        da una famiglia di tessitori, e per cento anni fu il solo posto della zona che dava lavoro in inverno. Oggi il mulino è
        un museo, e nei giorni buoni ha più visitatori di quanti abitanti ha il paese.""",
    "nl": """De oude molen staat aan het einde van het dal, waar de weg naar het noorden draait en de rivier op zijn breedst is. Hij is
        gebouwd door een familie van wevers, en honderd jaar lang was het de enige plaats in de streek die in de winter werk had.
        Nu is de molen een museum, en op een goede dag zijn er meer bezoekers dan het dorp inwoners heeft.""",
}


def test_a_verdict_does_not_depend_on_other_documents(spark):
    schema = "doc_id long, text string, lang string"
    plain = [(i, text, lang) for i, (lang, text) in enumerate(PARAGRAPHS.items())]
    tables = [(100 + i, " | ".join(f"{w.upper()} {n}" for n, w in enumerate(text.split())), lang) for i, text, lang in plain]
    foreign = [(200, " ".join(text for lang, text in PARAGRAPHS.items() if lang != "en"), "en")]

    def verdicts(rows):
        return {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, schema)).collect()}

    together = verdicts(plain + tables + foreign)
    assert together == {i: i < 100 for i, *_ in plain + tables + foreign}
    assert verdicts(tables[:1]) == {100: False} and verdicts(plain[:1]) == {0: True}


def plain_quality_counts(text):
    """The counts by their definitions, one window and one line at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = text.split("\n")
    again = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(repeated)


def test_quality_counts_equal_plain_restatement(spark):
    texts = random_texts(["a ", "b ", "a b ", "\n", " \n", "é|", "\x0b", "\x85", "\xa0", "#", "中 "], 800) + [
        " ".join(random.Random(i).choices("abc", k=60)) for i in range(40)
    ]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality.quality_verdicts(documents(spark, texts)).collect():
        assert tuple(r[name] for name in names) == plain_quality_counts(texts[r.doc_id]), texts[r.doc_id]


LINE = "Once upon a time, there was a river, and it ran past the town."
CARD = f"<aside class=related><article><p>{LINE}</p></article></aside>"


@pytest.mark.parametrize("html, lines", [
    (f"<form><nav>menu</nav><article><p>{LINE}</p></article>{CARD}</form>", 1),
    (f"<div class='has-sidebar'><p>{LINE}</p><p>{LINE}</p></div>", 2),
    (f"<form id=notice><div><p>{LINE}</p><p>{LINE}</p></div><div class=ad>buy</div></form>", 2),
    (f"<div>{LINE}<br>{LINE}</div><div id=box><p>Small, box.</p></div>", 1),
    (f"<div>{LINE}<div><p>{LINE}</p><p>{LINE}</p></div>{LINE}</div>", 4),
    (f"<div><p>{LINE}</p></div><div class=comments>{f'<p>{LINE}</p>' * 9}</div>", 1),
])
def test_articles_in_unusual_places_stay_whole(html, lines):
    text = page_text.main_text(html)
    assert text.count("\n") == lines - 1 and LINE in text and not {"menu", "buy", "Small"} & set(text.split())


def test_unclosed_tags_take_linear_time():
    started = time.process_time()
    assert page_text.main_text("<p>text" + "<a " * 200_000) == "text"
    assert page_text.main_text("<p>text</p>" + " < " * 200_000).startswith("text")
    assert time.process_time() - started < 5


def test_pages_as_a_table(spark):
    rows = [(1, "u", f"<p>{LINE}</p>", 5), (1, "u", f"<p>{LINE}</p>", 5), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = [(row.page_id, row.text, row.n_chars) for row in page_text.page_texts(pages).collect()]
    assert sorted(found, key=str) == [(1, LINE, len(LINE)), (1, LINE, len(LINE)), (None, "", 0)]
    assert page_text.page_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain <b>words</b>", "plain words"), ("<p>one<p>two", "one\ntwo"), ("<p>cut o<a hre", "cut o"),
    ("<nav>menu</nav><article><h1>T &amp; U</h1><p>One,\n two</article><footer>end</footer>", "T & U\nOne, two"),
    ("<div class='menu'>x</div><div id=content><p>Long, long, long text.</p><ul><li>a<li>b</ul></div>"
     "<section class='comments'><p>I, too, think, so.</p></section>", "Long, long, long text.\na\nb"),
    ("<script>if (a<b) '</p>'</script><article><p>text</p><div class=ad>buy</div><p>more</p></article>", "text\nmore"),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_licences(spark):
    texts = [
        "Intro.\nLicensed under the Apache License, Version 2.0.\nText", "Released under the MIT License.", "no licence here",
        "This work is licensed under the GNU General Public License,\nversion 3, or (at your option) any later version.",
        "Licensed under CC BY-NC 4.0. All rights reserved.", *ODD,
    ]
    got = {(r.doc_id, r.licence) for r in licences.find_licences(documents(spark, texts)).collect()}
    assert got == {(0, "Apache-2.0"), (1, "MIT"), (3, "GPL-3-or-later"), (4, "CC-BY-NC-4.0"), (4, "proprietary")}


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the Apache License 2.0", "Apache-2.0"), ("SPDX-License-Identifier: MIT", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3-or-later"), ("GNU General Public License v3.0", "GPL-3-only"),
    ("GNU Lesser General Public License, version 2.1", "LGPL-2.1-only"), ("ISC License", "ISC"), ("the zlib license", "Zlib"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "CC-BY-NC-SA-4.0"), ("Eclipse Public License - v 2.0", "EPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("distributed under the terms of the Quiet Harbour Licence", "unknown"), ("SPDX-License-Identifier: Harbour-1.0", "unknown"),
    ("a driving licence is needed here", None), ("she works at the Apache reservation, all year", None),
])
def test_common_licences_and_look_alikes(text, licence):
    assert list(licences.licences_of(text)) == ([licence] if licence else [])


def test_few_tokens_wait_for_the_next_block(monkeypatch):
    monkeypatch.setattr(token_matrices, "BLOCK_TOKENS", 40_000)
    pick, held = random.Random(3), []
    for _ in range(30):
        held += [token_matrices.Piece(1, 0, bytes(4 * pick.randrange(1100, 1900))) for _ in range(20)]
        written, waiting = token_matrices.split_rows(token_matrices.best_fit(held, 2048), 2048)
        assert sum(len(row.pieces) for row in written + waiting) == len(held)
        held = [piece for row in waiting for piece in row.pieces]
        assert sum(map(len, held)) <= 20_000


def test_empty_tables(spark):
    docs = documents(spark, [""]).limit(0)
    for result in (
        token_counts.count_tokens(docs, PIECES), packing.pack_documents(docs, ENCODER), pii.personal_data(docs),
        token_matrices.pack_token_matrices(docs, ENCODER), quality.quality_verdicts(docs), licences.find_licences(docs),
    ):
        assert result.count() == 0
