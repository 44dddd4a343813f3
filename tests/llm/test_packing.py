"""Cutting plans, and documents packed into sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import documents, none, odd, prose
from timeclerk.llm import cutting_stock, packing, token_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TOKENIZER = Tokenizer.from_file(VOCABULARY)
TOKENIZER.encode_special_tokens = True


def plain_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def test_word_by_word_ids_are_those_of_whole_texts():
    with open(VOCABULARY, encoding="utf-8") as file:
        tokenizer = token_ids.WordTokenizer(file.read())
    texts = [
        prose(1, 300), "Don't STOP\n\n now!!  'tis 3.14%", "ÀÉÎ é ΟΔΟΣ ὈΔΥΣΣΕΎΣ İstanbul", "中文 混合 text　wide space", "a\x01b \x01 \x01\x01 c", "what?! (so) it's, rock'n'roll. x's.",
        "<|endoftext|> <|startoftext|>", "", None, " \t ", "😀👍🏽 ‍ x",
    ]
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == [plain_ids(text)[:-1] for text in texts]


@pytest.mark.parametrize("demand, fewest", [({3: 9, 2: 9}, 5), ({6: 4, 5: 4, 4: 4}, 6), ({10: 7}, 7), ({4: 1}, 1), ({7: 40, 3: 40, 5: 20}, 50), ({}, 0)])
def test_plans_cut_the_demand_from_the_fewest_rolls(demand, fewest):
    sizes = np.array(sorted(demand), np.int64)
    counts = np.array([demand[size] for size in sizes], np.int64)
    plan = cutting_stock.cutting_plan(sizes, counts, 10)
    assert all((pattern * sizes).sum() <= 10 for pattern, _ in plan)
    assert (sum((pattern * times for pattern, times in plan), np.zeros(len(sizes), int)) == counts).all()
    assert sum(times for _, times in plan) == fewest


def check_packed(rows: list, texts: list[tuple], room: int) -> float:
    """Every token of every text lies in one piece, and every sequence is without gaps; returns the share of padding."""
    sequences, found = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        found[row.doc_id].append((row.start, row.doc_tokens, ids))
    sizes = []
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [0, *np.cumsum([length for _, length in pieces]).tolist()][:-1]
        sizes.append(sum(length for _, length in pieces))
    assert max(sizes, default=0) <= room
    expected = defaultdict(list)
    for doc_id, text in texts:
        expected[doc_id].append(plain_ids(text))
    assert found.keys() == expected.keys()
    for doc_id, wanted in expected.items():
        if len(wanted) == 1:
            assert [token for _, _, ids in sorted(found[doc_id]) for token in ids] == wanted[0]
            assert {total for _, total, _ in found[doc_id]} == {len(wanted[0])}
        assert sorted(token for _, _, ids in found[doc_id] for token in ids) == sorted(token for ids in wanted for token in ids)
    stored = sum(size if size & (size - 1) == 0 else room for size in sizes)
    return 1 - sum(sizes) / stored if stored else 0


def test_documents_are_packed_tightly(spark):
    texts = [(i, prose(i, (i * 37) % 400)) for i in range(400)] + [(1_000, prose(7, 4_000)), (1_001, "")]
    rows = packing.pack_documents(documents(spark, texts).repartition(3), VOCABULARY, 2, room=1024).collect()
    assert check_packed(rows, texts, 1024) < 0.03


def test_packing_of_odd_rows(spark):
    texts = [(r.doc_id, r.text) for r in odd(spark).collect()]
    assert check_packed(packing.pack_documents(odd(spark), VOCABULARY, 2).collect(), texts, 4096) < 0.02
    assert packing.packed_pieces(none(spark)).count() == 0
