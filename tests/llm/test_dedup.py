"""Exact, near, line and passage de-duplication against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

import corpus_pipeline
from incidentlab.llm import exact_dedup, line_dedup, simhash, substring_dedup
from incidentlab.llm.graph import connected_components
from incidentlab.llm.suffix_sort import HashedText, sort_suffixes
from tests.llm.corpus import odd_rows, sentence, table


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_groups_match_brute_force(spark):
    rows = [(i, sentence(i % 40, 3 + i % 5)) for i in range(100, 400)] + odd_rows()
    groups = defaultdict(list)
    for row in rows:
        groups[lower(row[1])].append(row[0])
    expected = Counter(
        (r[0], max(groups[lower(r[1])]), len(groups[lower(r[1])]), r[0] == max(groups[lower(r[1])]), hashlib.sha256(lower(r[1])).hexdigest())
        for r in rows
    )
    assert Counter(map(tuple, exact_dedup.dedupe_exact(table(spark, rows)).collect())) == expected


def test_stages_keep_one_row_of_each_group(spark):
    a, b, c = sentence(1, 60), sentence(2, 60, "de"), sentence(3, 60)
    docs = table(spark, [(3, a), (3, a), (None, a), (2, a), (None, b), (None, b), (3, c), (3, c)])
    for stage, first in ((corpus_pipeline.without_copies, 3), (corpus_pipeline.without_near_copies, 2)):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(first, a), (None, b), (3, c)])


def test_texts_without_letters_go_whatever_their_id(spark):
    docs = table(spark, [(i, sentence(i, 20), "en") for i in range(8)] + [(None, sentence(9, 20)), (None, None), (1, "12345")])
    assert Counter(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == Counter([*range(8), None])


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = table(spark, [(1, "some text"), (2, None), (3, "12345"), (None, "漢字")])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, None}


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = np.frombuffer(b"".join(hashlib.sha256(bytes([i, j])).digest() for i in range(40) for j in range(50)), np.uint8).reshape(-1, 32)
    sizes, placed = exact_dedup._build_levels(keys[:1500])
    slots = exact_dedup._slots(keys[:1500], sizes, placed)
    assert sorted(slots) == list(range(1500))
    strange = exact_dedup._slots(keys[1500:], sizes, placed)
    stored = keys[:1500][np.argsort(slots)]
    assert not (stored[strange] == keys[1500:]).all(axis=1).any()


def plain_fingerprint(text: str | None) -> int:
    words = lower(text).split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(spark):
    rows = odd_rows()[:-3] + [(i, sentence(i % 12, 60) + " " + sentence(i, i % 3)) for i in range(10, 120)]
    prints = {(r[0], r[1]): plain_fingerprint(r[1]) for r in rows}
    component = {k: k[0] for k in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert got == {(k[0], f"{prints[k]:016x}", component[k]) for k in prints}


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    values = [(i * 7919) % 4096 for i in range(300)]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in set(values)], "fingerprint long"), 1, 3).collect()
    assert all((r.left ^ r.right).bit_count() <= 1 for r in links)
    parts = {r.node: r.component for r in connected_components(spark.createDataFrame(links)).collect()}
    for a in set(values):
        for b in set(values):
            if (a ^ b).bit_count() == 1:
                assert parts[a] == parts[b]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lines_match_all_pairs(spark):
    base = [sentence(i, 9) for i in range(6)]
    lines = [b for b in base]
    for i, line in enumerate(base):
        words = line.split()
        lines += [" ".join([*words[:i], "changed", *words[i + 1 :]]), " ".join(words[:-1]), " ".join(["more", *words]), line.upper() + "  ", " ".join(words[2:] + words[:2])]
    lines += ["too short", "Too  short", "too long", "", " \t", " \t", "\u3000", "\u3000", "没有空格的一行文字", "没有空格的一行文字", "没有空格的两行文字"]
    rows = [(10 + i, "\n".join(lines[i::7])) for i in range(7)] + [(1, None), (2, "")]
    seen, expected = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            if not words or not any(words == other or (min(len(words), len(other)) >= 5 and one_edit(words, other)) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected[doc_id] = "\n".join(kept)
    got = line_dedup.dedupe_lines(table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert sum(r.n_removed for r in got) > 10


def test_lines_one_word_apart_at_any_place(spark):
    words = "one two three four five six seven eight nine ten eleven".split()
    rows = []
    for n in range(5, 12):
        base = [f"{w}{n}" for w in words[:n]]
        changed = [" ".join([*base[:i], "other", *base[i + 1 :]]) for i in range(n)]
        shorter = [" ".join(base[:i] + base[i + 1 :]) for i in range(n)] if n > 5 else []
        rows += [(100 * n, " ".join(base))] + [(100 * n + i, line) for i, line in enumerate(changed + shorter, 1)]
    got = {r.doc_id: r.n_removed for r in line_dedup.dedupe_lines(table(spark, rows)).collect()}
    assert got == {i: int(i % 100 > 0) for i, _ in rows}


def test_lines_of_texts_with_one_id_or_none(spark):
    own, common = sentence(1, 9), sentence(2, 9, "de")
    rows = [(7, f"{common}\n{own}"), (7, f"alone here\n{common}\r"), (None, f"x\n{own}"), (None, "All rights reserved."), (9, "All\trights reserved.\r")]
    got = Counter((r.doc_id, r.text) for r in line_dedup.dedupe_lines(table(spark, rows)).collect())
    kept = [t for _, t in got.elements()]
    assert sum(own in t for t in kept) == 1 == sum(common in t for t in kept) and sum("reserved" in t for t in kept) == 1
    assert sum("alone here" in t for t in kept) == 1 and len(kept) == 5


def test_suffixes_sort_like_bytes():
    text = sentence(3, 400).encode() * 2
    starts = np.arange(0, len(text) - 30, 3)
    group = np.sort(starts % 5)
    order = sort_suffixes(HashedText(text), starts, group, 30)
    for g in range(5):
        own = [text[s : s + 30] for s in starts[order[group == g]]]
        assert own == sorted(text[s : s + 30] for s in starts[group == g])


def test_shared_windows_match_brute_force_from_one_suffix_a_side(monkeypatch):
    sort, n_sorted, length = substring_dedup.sort_suffixes, [], substring_dedup.LENGTH
    monkeypatch.setattr(substring_dedup, "sort_suffixes", lambda text, starts, *rest: n_sorted.append(len(starts)) or sort(text, starts, *rest))
    pick, segments, offsets, groups = random.Random(5), [], [], []
    sides = [pick.randbytes(400) for _ in range(3)]
    for i in range(60):
        before, after = pick.randint(100, 368), pick.randint(100, 368)
        left = pick.randbytes(400 - before) + pick.choice(sides)[400 - before :]
        right = pick.choice(sides)[:after] + pick.randbytes(400 - after)
        offsets.append(pick.randint(200, 368))
        segments.append(left[400 - offsets[-1] :] + b"anchor".ljust(32) + right[: 368 - pick.randint(0, 100)])
        groups.append(i // 12)
    windows = [(g, o - w, s[w : w + length]) for s, o, g in zip(segments, offsets, groups, strict=True) for w in range(len(s) - length + 1)]
    count = Counter(windows)
    expected = Counter((g, d) for g, d, window in windows if count[g, d, window] > 1)
    rows = zip(*substring_dedup.shared_windows(segments, np.array(offsets), np.array(groups)), strict=True)
    assert Counter((groups[i], offsets[i] - w) for i, first, last in rows for w in range(first, last + 1)) == expected
    assert sum(expected.values()) > 100 and n_sorted == [60, 60]


def covered(texts: list[bytes], length: int) -> list[list[bool]]:
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    marks = [[False] * len(t) for t in texts]
    for t, m in zip(texts, marks, strict=True):
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                m[i : i + length] = [True] * length
    return marks


def check_passages(spark):
    passage, other = sentence(900, 90), "ab" * 300
    rows = [(i, sentence(i, 40) + (passage[i : i + 395 + i] if i % 3 else other[: 380 + i]) + sentence(50 + i, 30)) for i in range(20)]
    rows += [(30, None), (31, ""), (32, "short"), (33, "z" * 900), (34, sentence(3, 200)), (35, sentence(3, 200)), (36, sentence(3, 200) + "!")]
    texts = [(r[1] or "").encode() for r in rows]
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, rows)).collect()}
    for row, text, marks in zip(rows, texts, covered(texts, 400), strict=True):
        kept = bytes(c for c, gone in zip(text, marks, strict=True) if not gone)
        spans = sum(now and not before for before, now in zip([False, *marks], marks, strict=False))
        assert (bytes(got[row[0]].kept), got[row[0]].n_removed, got[row[0]].n_spans) == (kept, sum(marks), spans), row[0]


def test_passages_match_brute_force(spark):
    check_passages(spark)


def test_common_anchors_are_settled_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SORTED_SEGMENTS", 2)
    check_passages(spark)


def test_single_windows_of_common_anchors(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SORTED_SEGMENTS", 1)
    check_passages(spark)


def test_common_passages_are_not_taken_apart(spark, monkeypatch):
    sizes, saved = {}, substring_dedup.saved

    def counted(df, name):
        result = saved(df, name)
        sizes[name] = max(sizes.get(name, 0), result.count())
        return result

    monkeypatch.setattr(substring_dedup, "SORTED_SEGMENTS", 2)
    monkeypatch.setattr(substring_dedup, "saved", counted)
    passage = sentence(900, 150)
    rows = [(i, sentence(i, 80) + passage + sentence(50 + i, 80)) for i in range(30)]
    assert {r.n_removed >= len(passage) for r in substring_dedup.remove_repeats(table(spark, rows)).collect()} == {True}
    # A segment makes at most 8 parts, and only the part in which the passage ends is cut again.
    assert set(sizes) == {"text-segments", "shared-segments", "segment-parts"}
    assert sizes["segment-parts"] <= 8 * sizes["shared-segments"]


def test_empty_tables(spark):
    empty = table(spark, [])
    for operator in (exact_dedup.dedupe_exact, simhash.near_duplicates, line_dedup.dedupe_lines, substring_dedup.remove_repeats):
        assert operator(empty).count() == 0
