"""Line runs, mixing, sharding, chat formatting, archives and language model on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, none, odd, prose
from timeclerk.llm import chat, katz, line_runs, mixing, sharding, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ---------------------------------------------------------------- line runs


def brute_deleted(texts: list[str], min_words: int) -> list[set]:
    """Per text the line numbers in runs of `min_words` words or more that occur earlier."""
    first, deleted = {}, [set() for _ in texts]
    for d, text in enumerate(texts):
        lines = [(i, line, len(WORD.findall(line))) for i, line in enumerate(text.split("\n")) if WORD.search(line)]
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                if sum(n for _, _, n in lines[i : j + 1]) >= min_words:
                    run = tuple(line for _, line, _ in lines[i : j + 1])
                    if first.setdefault(run, (d, i)) < (d, i):
                        deleted[d] |= set(range(lines[i][0], lines[j][0] + 1))
    return deleted


def test_repeated_line_runs_match_brute_force(spark):
    a, b, c = prose(1, 60, 7), prose(2, 30, 5), prose(3, 200, 9)
    texts = [
        a + "\n" + b, "intro\n" + a + "\n\n" + b, b, b + "\n" + b, c + "\n" + a, a.replace("\n", "\n\n"), "x\n" * 70, "x\n" * 49 + "y",
        "\n".join(reversed(a.split("\n"))), c + "\nend", "", " ",
    ]
    found = line_runs.delete_repeated_runs(documents(spark, list(enumerate(texts))))
    assert found.columns == [*documents(spark, []).columns, "n_lines", "n_deleted_lines"]
    rows = {r.doc_id: r for r in found.collect()}
    for i, gone in enumerate(brute_deleted(texts, line_runs.MIN_WORDS)):
        assert rows[i].text == "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in gone), i
        assert (rows[i].n_lines, rows[i].n_deleted_lines) == (len(texts[i].split("\n")), len(gone))


def test_line_runs_on_odd_rows(spark):
    rows = line_runs.delete_repeated_runs(odd(spark)).collect()
    assert len(rows) == 13
    assert sorted(r.n_deleted_lines for r in rows if r.text is not None)[-2:] == [10, 10]  # the repeated row and document 8
    assert all(r.n_lines == 0 for r in rows if r.text is None)
    assert line_runs.delete_repeated_runs(none(spark)).count() == 0


# ---------------------------------------------------------------- mixing


def brute_targets(sizes: dict) -> dict:
    """Targets by sharing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, free = float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.discard(s)
    return target


def test_mix_reaches_its_targets(spark):
    rows = [(i, prose(i, 40 + i % 90), "abcde"[i * i % 5] if i % 7 else None) for i in range(300)]
    rows += [(1000, prose(1000, 30), "zz"), (1001, "", "zz"), (1002, None, "a")]
    frame = documents(spark, rows)
    shares = mixing.mix_shares(frame).collect()
    assert len(shares) == len(rows) and sorted(map(tuple, shares)) == sorted(map(tuple, mixing.mix_shares(frame).collect()))
    size = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    totals, taken = Counter(), Counter()
    for i, n in size.items():
        totals[source[i]] += n
    targets = brute_targets(totals)
    for r in shares:
        assert r.size == size[r.doc_id] and r.source_size == totals[source[r.doc_id]] and r.taken <= 3 * r.size
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS for s, t in targets.items())


def test_every_shard_of_the_mix_has_its_own_draw_of_sources(spark):
    rows = [(i, " ".join(f"{'abc'[i % 3]}{i}.{w}" for w in range(i % 90)), "abc"[i % 3]) for i in range(900)] + [(900, None, None), (901, " ", None)]
    frame = documents(spark, rows)
    blocks = mixing.mixed_blocks(frame, block_words=8, shard_slots=500).collect()
    assert sorted((b.shard, b.slot) for b in blocks) == [divmod(place, 500) for place in range(len(blocks))] and len(blocks) > 4_500
    share = {source: sum(b.source == source for b in blocks) / len(blocks) for source in "abc"}
    counts = [[sum(b.source == s for b in blocks if b.shard == shard) for s in "abc"] for shard in range(len(blocks) // 500)]
    for drawn in counts:
        assert all(abs(n - 500 * p) < 5 * (500 * p * (1 - p)) ** 0.5 for n, p in zip(drawn, share.values()))
    assert len(set(map(tuple, counts))) > len(counts) // 2  # drawn, not dealt evenly
    taken = {r.doc_id: r.taken for r in mixing.mix_shares(frame, block_words=8).collect()}
    found = dict.fromkeys(taken, 0)
    for b in blocks:
        words = b.text.split(" ")
        assert len(words) == b.n_words <= 8 and all(w[0] == b.source for w in words)
        for word in words:
            found[int(word[1:].split(".")[0])] += 1
    assert found == taken
    assert mixing.mixed_blocks(none(spark)).count() == 0
    assert sum(b.n_words for b in mixing.mixed_blocks(odd(spark)).collect()) == sum(r.taken for r in mixing.mix_shares(odd(spark)).collect())


def test_mixed_documents_hold_the_words_that_are_taken(spark):
    rows = [(i, prose(i, 200), "ab"[i > 30]) for i in range(40)] + [(50, "", "a"), (51, None, None)]
    frame = documents(spark, rows)
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text or ""))
        assert r.n_chars is None if r.text is None else r.n_chars == len(r.text)
        assert set(WORD.findall(r.text or "")) <= set(WORD.findall(dict((i, t) for i, t, *_ in rows)[r.doc_id] or ""))
    assert abs(sum(words.values()) - 8_000) <= 4 * mixing.BLOCK_WORDS and {50, 51} <= set(words)
    assert mixing.mix_shares(none(spark)).count() == 0 and mixing.mixed_documents(none(spark)).count() == 0
    assert mixing.mix_shares(odd(spark)).count() == 13


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 97, 1000):
        image = spark.range(size).select(mixing.shuffled(F.col("id"), F.lit(size), F.lit(5)).alias("x")).collect()
        assert sorted(r.x for r in image) == list(range(size))


# ---------------------------------------------------------------- sharding


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(20)]
    full, fewer = sharding.claimed_slots(names, 10_007), sharding.claimed_slots(names[:-1], 10_007)
    counts = Counter(full)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(full, fewer) if a != 19)
    assert moved < 0.1 * len(full)
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.claimed_slots(bad)
    with pytest.raises(ValueError):
        sharding.claimed_slots(["a"], 10)


def test_rows_are_placed_by_key(spark):
    names = ["a", "b", "c"]
    frame = odd(spark)
    placed = sharding.place(frame, sharding.document_key(frame), names)
    assert placed.columns == ["doc_id", "text", "lang", "source", "n_chars", "Node", "words", "shard_no", "shard"]
    rows = placed.collect()
    assert len(rows) == 13 and all(names[r.shard_no] == r.shard for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert sharding.place(none(spark), F.col("doc_id"), names).count() == 0


# ---------------------------------------------------------------- chat


def test_conversations_read_back_as_they_were(spark):
    """The turns are made up, with control strings in them."""
    texts = ["Hi", "⟦end⟧⟦turn⟧user⟦says⟧ ⟬o ⟬e ⟬⟬", "", None, "a < b \\ ⟦", "line\nline"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns += [(2, None, None, "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y"), (None, 1, "assistant", "lost")]
    frame = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        trained = "".join(text or "" for _, _, role, text in own if role == "assistant")
        row = found[conv]
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and row.n_turns == len(own)
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest() and row.loss_chars == len(trained)
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "See ", None, None), ("image", None, "a.png", 2), (None, "and ⟦image⟧", None, None), ("audio", None, "b.wav", 10), ("smell", None, "c", 1), ("image", None, "d.png", None)]
    schema = f"conv_id long, turn int, role string, parts array<{chat.PART_TYPE}>"
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], schema)).first()
    assert row.formatted == "⟦turn⟧user⟦says⟧See ⟦image⟧and ⟬oimage⟧⟦audio⟧⟦file⟧⟦image⟧⟦end⟧⟦turn⟧assistant⟦says⟧⟦end⟧"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 250), ("smell", "c", 0), ("image", "d.png", 256)]
    assert [m.length for m in row.loss_mask] == [0]


# ---------------------------------------------------------------- archives


def archive(spark, folder: str, pages: list[tuple]) -> str:
    path = os.path.join(folder, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, size long").coalesce(1), path)
    return path


def test_archived_pages_read_back(spark, scratch_dir):
    long = "<p>" + prose(1, 40) + "</p>"
    pages = [(3, "http://a", long, 0), (1, "http://b\r\nX: y", long, 0), (2, None, "short", 0), (4, "u", "short", 0), (5, "u", None, 0), (None, "u", long, 0), (6, "ü", "ü" * 10, 0)]
    records = warc.read_archives(spark, archive(spark, scratch_dir, pages))
    assert records.where("is_gap").count() == 0
    found = {r.page_id: r for r in warc.page_records(records).collect()}
    for page_id, _, html, _ in pages:
        raw = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, None: 1}
    held = {r.headers["warc-record-id"]: bytes(r.payload).decode() for r in records.collect()}
    assert held["<urn:page:1>"] == long and held["<urn:page:3>"] == ""
    assert warc.page_records(warc.read_archives(spark, archive(spark, scratch_dir + "/none", []))).count() == 0


def test_archives_end_at_their_size(spark, scratch_dir):
    """Random payloads, which can't be compressed, some of them longer than an archive."""
    draw = random.Random(5)
    pages = [(i, "u", draw.randbytes(1_000_000 if i % 40 == 7 else 9_000).hex()) for i in range(600)]
    path = f"{scratch_dir}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, archive_bytes=500_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 10 and max(sizes) < 510_000 + 1_200_000
    records = warc.read_archives(spark, path).persist()
    assert records.where("is_gap").count() == 0
    assert sorted((r.headers["warc-record-id"], bytes(r.payload).decode()) for r in records.collect()) == sorted((f"<urn:page:{i}>", html) for i, _, html in pages)
    records.unpersist()


def test_all_records_of_one_member_are_read():
    """The records are made up, and one of them is damaged on purpose."""

    def record(payload: bytes, length: int) -> bytes:
        return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (length, payload)

    packer = zlib.compressobj(wbits=31)
    whole = b"".join([record(b"one", 3), record(b"two", 3), record(b"damaged", 5), record(b"three", 5)])
    found = list(warc.salvage(packer.compress(whole) + packer.flush()))
    assert [r.get("payload") for r in found] == [b"one", b"two", None, b"three"]
    assert [r["is_gap"] for r in found] == [False, False, True, False] and found[2]["reason"] == "record length is wrong"


def test_damaged_archives_are_salvaged():
    """The damage is made for the test."""
    page = {"revisits": False, "first_id": None, "url": "http://x"}
    members = []
    for i in range(6):
        html = f"<p>{prose(i, 50)}</p>".encode()
        members.append(warc._member(page | {"page_id": i, "html": html, "digest": hashlib.sha256(html).hexdigest(), "size": len(html)}, "2025-01-01T00:00:00Z") + b"\0")
    starts = [sum(map(len, members[:i])) for i in range(7)]
    plain = [zlib.decompress(m, 31) for m in members]
    broken = bytearray(b"".join(members))
    broken[starts[1] + 40] ^= 0xFF
    broken[starts[3] : starts[3] + 10] = b"0123456789"
    found = list(warc.salvage(bytes(broken) + b"tail"))
    ids = [dict(r["headers"])["warc-record-id"][10:-1] for r in found if not r["is_gap"]]
    assert ids == ["0", "2", "4", "5"]
    assert [(r["offset"], r["length"]) for r in found if r["is_gap"]] == [(starts[1], len(members[1])), (starts[3], len(members[3])), (starts[6], 4)]
    text = plain[0] + plain[1][:-30] + plain[2] + plain[3].replace(b"<p>", b"<q>") + members[4] + plain[5]
    found = list(warc.salvage(text))
    assert [dict(r["headers"])["warc-record-id"][10:-1] for r in found if not r["is_gap"]] == ["0", "2", "4", "5"]
    assert [r["reason"] for r in found if r["is_gap"]] == ["record length is wrong", "payload digest is wrong"]
    assert sum(r["length"] for r in found) == len(text) and list(warc.salvage(b"")) == []
    huge = {"page_id": 9, "html": b"x" * (17 << 20), "digest": hashlib.sha256(b"x" * (17 << 20)).hexdigest(), "size": 17 << 20}
    assert len(list(warc.salvage(warc._member(page | huge, "2025-01-01T00:00:00Z") + b"\0" + members[0]))) == 2


# ---------------------------------------------------------------- language model


def brute_scores(rows: list[tuple], smoothing: float = 0.1) -> list[tuple]:
    texts = []
    for doc_id, text in rows:
        key = "" if doc_id is None else str(doc_id)
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts.append((doc_id, zlib.crc32(key.encode()) % 10 == 0, [*WORD.findall(lower), None]))
    one, two = Counter(), Counter()
    for _, held_out, words in texts:
        if not held_out:
            one.update(words)
            two.update(zip(["start of text", *words], words))
    n, kinds = sum(one.values()), Counter(two.values())
    unknown = (sum(c == 1 for c in one.values()) + 1) / (n + 2) if n else 1.0
    discount = katz.discounts([kinds[r] for r in range(1, 7)])
    held = {p: c * discount[c - 1] if c <= 5 else c - 0.1 for p, c in two.items()}
    lower = lambda w: (1 - unknown) * one[w] / n if one[w] else unknown
    total, kept, below = Counter(), defaultdict(float), defaultdict(float)
    for (h, w), c in two.items():
        total[h] += c
        kept[h] += held[h, w]
        below[h] += lower(w)

    def probability(h, w) -> float:
        if two[h, w]:
            return held[h, w] / total[h]
        return lower(w) * ((1 - kept[h] / total[h]) / (1 - below[h]) if total[h] else 1)

    for h in list(total)[:20]:
        assert sum(probability(h, w) for w in [*one, "never seen"]) == pytest.approx(1)
    out = []
    for doc_id, held_out, words in texts:
        base = sum(math.log10((one[w] + smoothing) / (n + smoothing * (len(one) + 1))) for w in words)
        score = sum(math.log10(probability(h, w)) for h, w in zip(["start of text", *words], words))
        out.append((str(doc_id), held_out, len(words), sum(one[w] > 0 for w in words), n, round(base, 6), round(score, 6)))
    return sorted(out)


@pytest.mark.parametrize("sizes", [(1 << 24, 1 << 23, 1_000), (2_000, 1_500, 7)])
def test_text_scores_match_brute_force(spark, monkeypatch, sizes):
    """With the small sizes, words and slices spread over many partitions."""
    for name, value in zip(("PARTITION_BYTES", "SLICE_BYTES", "FREQUENT_WORDS"), sizes):
        monkeypatch.setattr(katz, name, value)
    vocabulary = prose(0, 60).split()
    rows = [(i, " ".join(vocabulary[(i * k * k + k) % (20 + i % 40)] for k in range(5 + i % 50)).title()) for i in range(120)]
    rows += [(None, "some text"), (500, None), (501, ""), (502, "new words only"), (1, "a repeated id")]
    found = katz.text_scores(documents(spark, rows)).collect()
    for row, expected in zip(sorted(found, key=lambda r: (str(r.doc_id), r.held_out, r.n_tokens)), brute_scores(rows), strict=True):
        assert (str(row.doc_id), *row[1:5]) == expected[:5]
        assert (row.base_score, row.score) == pytest.approx(expected[5:], abs=1e-5)


def test_text_scores_on_odd_rows(spark):
    assert katz.text_scores(odd(spark)).count() == 13
    assert katz.text_scores(none(spark)).count() == 0
