"""Similarity join, decontamination, toxicity and repetition rules against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, none, odd, prose
from timeclerk.llm import phrase_index, repetition, similarity_join, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edited(text: str, every: int, seed: int = 0) -> str:
    """`text` with every n-th word replaced."""
    words = text.split(" ")
    return " ".join(f"edit{seed}x{i}" if i % every == every - 1 else w for i, w in enumerate(words))


def shingle_set(text: str | None) -> set:
    words = ALPHANUMERIC.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(rows: list) -> set:
    """Row positions grouped by links of at least 0.8."""
    group = list(range(len(rows)))
    sets = [shingle_set(r["text"]) for r in rows]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return {tuple(sorted(str(rows[i]["doc_id"]) for i in range(len(rows)) if group[i] == g)) for g in set(group)}


def test_similar_documents_match_brute_force(spark):
    rows = [(i, prose(i, 120)) for i in range(20)]
    rows += [(100 + i, edited(prose(i, 120), 60 + 10 * (i % 3), i)) for i in range(10)]  # about 0.8 to 0.95 similar
    rows += [(200 + i, edited(prose(0, 120), 100, i)) for i in range(30)] + [(300 + i, prose(1, 120)) for i in range(30)]
    frame = documents(spark, rows)
    found = similarity_join.similar_documents(frame).collect()
    classes = {}
    for row in found:
        classes.setdefault(row.class_id, []).append(str(row.doc_id))
    assert {tuple(sorted(ids)) for ids in classes.values()} == brute_classes(frame.collect())
    assert all((row.n_links > 0) == (len(classes[row.class_id]) > 1) for row in found)
    assert all(min(map(int, ids)) == key for key, ids in classes.items())


def test_copies_around_one_original_join_its_class(spark, monkeypatch):
    """Every copy is similar to the original, but hardly any to another copy, and each such link counts."""
    original = prose(0, 300, 300)
    words = original.split(" ")
    rows = [(0, original)]
    for i in range(1, 400):
        changed = np.random.default_rng(i).choice(60, 4, replace=False) * 5 + 2
        rows.append((i, " ".join(f"edit{i}" if n in changed else w for n, w in enumerate(words))))
    sets = [shingle_set(text) for _, text in rows]
    near = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    assert all(near[0]) and sum(map(sum, near)) < 0.1 * len(rows) ** 2
    frame = documents(spark, rows)
    assert {r.class_id for r in similarity_join.similar_documents(frame).collect()} == {0}
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 50)
    found = {r.doc_id: r for r in similarity_join.similar_documents(frame, trees=40, depth=5).collect()}  # enough trees to miss no pair
    assert {r.class_id for r in found.values()} == {0}
    assert [found[i].n_links for i, _ in rows] == [sum(links) - 1 for links in near]


def test_similarity_join_on_odd_rows(spark):
    found = {}
    for row in similarity_join.similar_documents(odd(spark)).collect():
        found.setdefault(row.doc_id, []).append((row.class_id, row.n_links))
    assert sorted(found[1]) == [(1, 0), (1, 2), (1, 2)]  # the repeated row, and document 8 with the same text
    assert found[8] == [(1, 2)] and found[5] == [(5, 1)] and found[6] == [(5, 1)]
    assert found[2] == [(2, 0)] and found[3] == [(3, 0)] and found[4] == [(4, 0)] and found[None] == [(None, 0)] * 2
    assert similarity_join.similar_documents(none(spark)).count() == 0


def test_one_of_each_class_stays(spark):
    kept = similarity_join.one_of_each_class(odd(spark))
    assert kept.columns == odd(spark).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "1", "None", "None", "2", "3", "4", "5", "7", "9"])
    assert similarity_join.one_of_each_class(none(spark)).count() == 0


def test_prefixes_are_shortened_until_the_recall_is_reached():
    depth, shortest = similarity_join.prefix_lengths(0.8, 0.995, 16, 8)
    assert depth == 8 and 1 - (1 - 0.8**shortest) ** 16 >= 0.995 > 1 - (1 - 0.8 ** (shortest + 1)) ** 16
    with pytest.raises(ValueError):
        similarity_join.prefix_lengths(0.1, 0.999, 2, 8)


def brute_contamination(text: str | None, tests: list[tuple]) -> tuple:
    words = ALPHANUMERIC.findall((text or "").lower())
    covered, items = set(), set()
    for item, passage in tests:
        wanted = ALPHANUMERIC.findall((passage or "").lower())
        size = min(10, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                covered |= set(range(i, i + size))
                items.add("" if item is None else str(item))
    return len(words), len(covered), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(covered)


def test_contamination_matches_brute_force(spark, monkeypatch):
    passage = prose(900, 25)
    tests = [(1, passage), (2, "Short one!"), (3, None), (4, ""), (None, prose(901, 12)), (1, passage), (10, " ".join(["la"] * 14))]
    rows = [
        (1, prose(1, 50) + " " + passage.upper() + " " + prose(2, 50)), (2, passage), (3, prose(3, 40) + " " + " ".join(passage.split()[:9])),
        (4, "a short, ONE"), (5, prose(901, 12) + "\n" + passage), (6, " ".join(["la"] * 30)), (None, passage), (7, None), (8, "short"), (9, "one"),
    ]
    items = spark.createDataFrame(tests, "item_id long, text string")
    columns = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    expected = sorted((str(i), *brute_contamination(t, tests)) for i, t in rows)
    for block_bytes in (phrase_index.BLOCK_BYTES, 100):  # the second one searches for the passages in several blocks
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block_bytes)
        found = phrase_index.contamination(documents(spark, rows), items).collect()
        assert sorted((str(r.doc_id), *[r[c] for c in columns]) for r in found) == expected
    clean = phrase_index.without_contaminated(documents(spark, rows), items)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 7, 8, 9]


def test_contamination_on_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, prose(2, 30))], "item_id long, text string")
    assert phrase_index.contamination(odd(spark), items).where("contaminated").count() == 3
    assert phrase_index.contamination(none(spark), items).count() == 0
    assert phrase_index.contamination(odd(spark), items.limit(0)).where("contaminated").count() == 0


def test_proximity_matches_allow_small_shifts(spark):
    words = prose(5, 10).split()
    shifted = words[:4] + ["extra"] + words[4:]
    index = phrase_index.build_index(documents(spark, [(1, " ".join(words)), (2, " ".join(shifted)), (3, " ".join(reversed(words)))]))
    tests = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = phrase_index.find_passages(index, tests, near=1).join(index.select("segment", F.posexplode("documents").alias("document", "d")), ["segment", "document"])
    assert sorted((r.d.doc_id, r.exact) for r in found.collect()) == [(1, False), (1, True), (2, False)]


def test_toxic_documents_are_found_in_the_held_out_fold(spark):
    """The marking word is made up."""
    rows, labels = [], []
    for i in range(600):
        text = prose(i, 60)
        toxic = i % 6 == 0
        rows.append((i, text.replace(" ", " grumbleface ", 2) if toxic else text))
        if i // 6 % 2 == 0:
            labels.append((i, int(toxic)))
    labels += [(None, 1), (3, None)]
    frame, marks = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(frame, marks)
    scores = toxicity.toxicity_scores(frame, model).collect()
    held_out = [r for r in scores if r.held_out]
    assert len(scores) == 600 and len(held_out) > 60
    assert all(r.predicted == int(r.doc_id % 6 == 0) for r in held_out)
    assert toxicity.without_toxic(frame, model).count() == 500
    odd_scores = toxicity.toxicity_scores(odd(spark), model).collect()
    assert len(odd_scores) == 13 and all(0 <= r.score < 0.5 for r in odd_scores)
    assert toxicity.toxicity_scores(none(spark), model).count() == 0
    unlearned = toxicity.learn(none(spark), marks.limit(0))
    assert {r.predicted for r in toxicity.toxicity_scores(odd(spark), unlearned).collect()} == {0}


def test_the_risk_estimate_never_rewards_overfitting():
    """With toxic texts hidden among the unlabelled ones, their mark still scores high."""
    rng = np.random.default_rng(0)

    def text(toxic: bool) -> np.ndarray:
        return np.unique(np.concatenate([rng.integers(10, 5_000, 40), [1, 2] if toxic else [3]]).astype(np.uint32))

    model = toxicity.train([text(True) for _ in range(200)], [text(i % 10 == 0) for i in range(2_000)], 0.1)
    assert 1 in model.features and model.weights[np.searchsorted(model.features, 1)].mean() > 1


def brute_repetition(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)

    def covered(size: int) -> int:
        places = {}
        for i in range(len(words) - size + 1):
            places.setdefault(tuple(words[i : i + size]), []).append(i)
        return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(size)})

    longest = 0
    while covered(longest + 1):
        longest += 1
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), covered(3), covered(10), longest


def test_repetition_figures_match_brute_force(spark):
    line = prose(7, 15)
    rows = [
        (1, prose(1, 200)), (2, "\n".join([line] * 5 + [prose(2, 100)])), (3, "na " * 70), (4, None), (5, ""), (6, "x y x y x y\n\n#*$ ü"), (7, prose(3, 49)),
        (8, prose(4, 60) + "\n" + prose(4, 60)), (9, prose(5, 300) + " " + " ".join(prose(5, 300).split()[:40])), (10, " \n \n"), (11, "a\nb\na \na"),
    ]
    found = {r.doc_id: r for r in repetition.repetition_verdicts(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert tuple(found[doc_id][c] for c in repetition.FIGURES) == brute_repetition(text), doc_id
    assert {i for i, r in found.items() if r.kept} == {1, 2, 9} - {i for i, r in found.items() if r.repeated_words > 0.3 * r.n_words}
    assert found[1].kept and found[9].kept and found[8].base_failed and found[7].base_failed


def test_a_sentence_scattered_over_a_text_counts_as_repetition(spark):
    sentence = prose(7, 15)
    text = " ".join(f"{sentence} {prose(100 + i, 18)}" for i in range(9))
    found = repetition.repetition_verdicts(documents(spark, [(1, text)])).first()
    assert found.repeated_words == 9 * 15 and not found.base_failed and not found.kept


def test_repetition_rules_on_odd_rows(spark):
    found = repetition.repetition_verdicts(odd(spark)).collect()
    assert len(found) == 13 and sum(r.kept for r in found) == 6
    assert repetition.repetition_verdicts(none(spark)).count() == 0
