"""Operators that compare documents, against brute force."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from chapterlens.llm import leaks, near_duplicates, repeats
from tests.llm.rows import ODD, documents, prose


def edited(text, share, seed):
    """A copy with some words replaced."""
    pick = random.Random(seed)
    return " ".join(f"new{pick.randrange(10**6)}" if pick.random() < share else word for word in text.split())


def plain_classes(texts):
    """The least text that each one is linked to, from all pairs."""
    runs = []
    for text in texts:
        words = (text or "").split()
        runs.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            if same or runs[i] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                a, b = sorted((classes[i], classes[j]))
                classes = [a if c == b else c for c in classes]
    return dict(enumerate(classes))


def found_classes(spark, texts):
    return {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD + [prose(i, 150) for i in range(40)]
    texts += [edited(texts[20 + i % 9], (0.005, 0.02, 0.06)[i % 3], i) for i in range(60)]
    assert found_classes(spark, texts) == plain_classes(texts)


def test_large_groups_around_the_least_similarity_stay_whole(spark):
    texts = [edited(prose(7, 1000), 0.0145, i) for i in range(250)]
    expected = plain_classes(texts)
    assert 10 < len(set(expected.values())) < 200
    assert found_classes(spark, texts) == expected


def test_no_link_is_lost_when_texts_are_dealt_into_many_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 4)
    texts = [edited(prose(7, 1000), 0.0145, i) for i in range(60)]
    expected = plain_classes(texts)
    assert 10 < len(set(expected.values())) < 55
    assert found_classes(spark, texts) == expected


def test_one_of_each_class_is_kept_when_texts_are_dealt_into_many_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 4)
    texts = [edited(prose(8, 1000), 0.0145, i) for i in range(60)]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, texts), "")
    assert {row.doc_id for row in kept.collect()} == set(plain_classes(texts).values())


def test_texts_that_resemble_no_other_are_not_read_again(spark, monkeypatch):
    read, remaining_links = [], near_duplicates.remaining_links

    def links(members, text, least):
        read.extend(row.doc_id for row in text.collect())
        return remaining_links(members, text, least)

    monkeypatch.setattr(near_duplicates, "remaining_links", links)
    text = prose(1, 200)
    texts = [text, *(prose(seed, 200) for seed in range(2, 8)), edited(text, 0.005, 1), text]
    assert found_classes(spark, texts) == plain_classes(texts)
    assert sorted(read) == [0, 7]


def test_rows_of_given_ids_are_found_among_many(spark):
    rows, ids = spark.range(-50_000, 50_000).toDF("doc_id"), spark.range(-50_000, 50_000, 10).toDF("doc_id")
    found = near_duplicates.likely_among(rows, ids)
    assert found.join(ids, "doc_id").count() == 10_000
    assert found.count() < 20_000
    assert near_duplicates.likely_among(rows, ids.limit(0)).count() == 0


def test_near_duplicates_that_repeat_a_line_often_are_found(spark):
    texts = [prose(300 + i, 100) for i in range(12)]
    texts += [" ".join([*text.split()[:20] * 20, text]) for text in texts]
    expected = plain_classes(texts)
    assert len(set(expected.values())) == 12
    assert found_classes(spark, texts) == expected


def plain_repeats(texts, length):
    """Removed bytes and what is left, window by window."""
    seen, result = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            window = raw[start : start + length]
            if window in seen:
                covered[start : start + length] = True
            seen.add(window)
        runs = int((covered & ~np.concatenate([[False], covered[:-1]])).sum()) if raw else 0
        result[i] = (len(raw), int(covered.sum()), runs, bytes(np.frombuffer(raw, np.uint8)[~covered]))
    return result


def test_repeated_text_equals_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    base = "".join(pick.choice("ab é") for _ in range(2500))
    texts = ODD[:8] + ["".join(
        base[(at := pick.randrange(2300)) : at + pick.randrange(400)] + pick.choice(["", "x", "\0", "ab" * 120])
        for _ in range(pick.randint(0, 5))
    ) for _ in range(120)]
    expected = plain_repeats(texts, 100)
    for most in (repeats.MAX_SEGMENTS, 2):  # merged together, and one window at a time
        monkeypatch.setattr(repeats, "MAX_SEGMENTS", most)
        rows = repeats.remove_repeats(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def plain_distance(pattern, text):
    """Least edits between a pattern and a stretch of a text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_equals_the_textbook_table():
    pick = random.Random(3)
    for _ in range(1500):
        pattern = "".join(pick.choice("abc") for _ in range(pick.randint(1, 12)))
        text = "".join(pick.choice("abc") for _ in range(pick.randint(0, 20)))
        assert leaks.edit_distance(pattern, text) == plain_distance(pattern, text)


def test_leaks_are_found_also_with_edits(spark):
    items = [prose(1000 + i, 40) for i in range(20)]
    texts = [f"{prose(i, 90)}\n{items[i % 20] if i < 40 else edited(items[i % 20], 0.08, i)} {prose(i + 500, 30)}" for i in range(60)]
    texts += [prose(i, 120) for i in range(60, 100)] + ODD
    benchmark = spark.createDataFrame([*enumerate(items), (20, None), (21, ""), (22, "of the")], "item_id long, text string")
    rows = leaks.find_leaks(documents(spark, texts), benchmark).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in rows}
    assert all(found[i, i % 20] == 0 for i in range(40))
    assert sum((i, i % 20) in found for i in range(40, 60)) >= 19
    assert all(doc_id < 60 for doc_id, _ in found)


def test_leaks_are_found_without_their_beginning():
    items = [" ".join(f"{word}{i % 7}" for i, word in enumerate(prose(2000 + k, 150).split())) for k in range(40)]
    index = leaks.PassageIndex(list(enumerate(items)))
    changed = [f"{prose(k, 30)} {edited(' '.join(item.split()[:22]), 1, k)} {' '.join(item.split()[22:])}" for k, item in enumerate(items)]
    cut = [f"{' '.join(item.split()[22:])} {prose(k, 30)}" for k, item in enumerate(items)]
    for texts in changed, cut:
        assert sum(k in found for k, found in enumerate(index.find(texts))) >= 39


def test_leaks_are_found_with_edits_in_all_words_and_without_spaces():
    # Made-up passages, one half of random Chinese characters, with deliberately wrong characters.
    pick = random.Random(8)
    items = [prose(3000 + k, 40) for k in range(40)] + ["".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(120)) for _ in range(40)]
    index = leaks.PassageIndex(list(enumerate(items)))
    texts = ["".join("#" if pick.random() < 0.15 else char for char in item) for item in items]
    within = [k for k, item in enumerate(items) if leaks.edit_distance(item, texts[k]) <= 0.2 * len(item)]
    found = list(index.find(f"{prose(k, 30)} {text} {prose(k + 1, 30)}" for k, text in enumerate(texts)))
    assert sum(k in found[k] for k in within) >= 0.95 * len(within) > 60


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_empty_tables(spark, sf0001):
    docs = documents(spark, [""]).limit(0)
    assert near_duplicates.duplicate_classes(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_leaks_equal_a_search_by_edit_distance_alone():
    items = [prose(4000 + k, pick) for k, pick in enumerate([8, 15, 30, 60] * 8)]
    index = leaks.PassageIndex(list(enumerate(items)))
    texts = [f"{prose(k, 25)} {edited(items[k % 32], 0.02 * (k % 10), k)} {prose(k + 9, 25)}" for k in range(96)]
    truth = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if leaks.edit_distance(item, text) <= 0.2 * len(item)}
    found = {(i, k) for i, some in enumerate(index.find(texts)) for k in some}
    assert found <= truth
    assert len(found) >= 0.95 * len(truth) > 60


def test_long_rules_of_dashes_make_few_meetings():
    index = leaks.PassageIndex([(1, "-" * 400), (2, prose(5, 40))])
    rule = "-" * 50_000
    assert len(index.meetings(leaks.characters(rule))[0]) < 2500
    assert list(index.find([rule, "---"])) == [{0: 0}, {}]


def test_candidate_pairs_grow_with_the_size_of_a_group():
    def pairs(count):
        registers = [near_duplicates.sketch(edited(prose(7, 300), 0.02, i).encode())[1] for i in range(count)]
        registers = np.frombuffer(b"".join(registers), np.uint8).reshape(count, -1)
        return len(list(near_duplicates.joining_pairs(registers, np.arange(count), 80, 2)))

    assert pairs(200) <= 400
    assert pairs(800) <= 1600
