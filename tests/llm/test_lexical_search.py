"""Ranked documents against scores added up term by term."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from incidentlab.llm import lexical_search
from tests.llm.corpus import odd_rows, sentence, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(found_terms(text))) for i, text, *_ in rows]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(found_terms(text))
    hits = []
    for item, own in wanted.items():
        scored = []
        for doc, c in counts:
            m = 100 - 90 + (90 * c.total() * total) // length
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) for t in own & c.keys()}
            score = sum(w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        hits += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(hits, key=repr)


ITEMS = [(1, "Water through THE house, house!"), (2, sentence(5, 20, "de")), (3, None), (4, "unknown"), (5, "漢字 ÄÖ same"), (5, "text 12345"), (None, "light")]


@pytest.mark.parametrize("tiles", [{}, {"TILE_ITEMS": 2, "TILE_TERMS": 3, "TILE_DOCS": 7}, {"PASS_TERMS": 4}])
def test_scores_and_ties(spark, monkeypatch, tiles):
    for name, value in tiles.items():
        monkeypatch.setattr(lexical_search, name, value)
    rows = odd_rows() + [(100 + i, sentence(i % 25, 5 + i % 4, "de" if i % 3 else "en")) for i in range(80)]
    rows += [(None, "Water"), (None, "Water"), (300, "water"), (299, "WATER")]
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id int, text string, score int")
    found = lexical_search.search(table(spark, rows).repartition(3), items, k=6).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows, ITEMS, 6)


def test_nothing_to_search(spark):
    docs = table(spark, [(1, "some text"), (2, None)])
    items = spark.createDataFrame([(1, "some"), (2, "")], "item_id long, text string")
    assert lexical_search.search(docs, items.where("item_id > 1")).count() == 0
    assert lexical_search.search(docs.where("doc_id = 2"), items).count() == 0


def test_wide_tiles_stay_exact():
    import numpy as np

    weight = np.full(10, 1 << 31)
    tiles = lexical_search.cut_tiles(np.zeros(10, np.int64), np.arange(10), weight, 1)
    assert all(len(t.terms) * int(t.weight.max()) * lexical_search.IMPACT < 1 << 53 for t in tiles) and len(tiles) == 3
    row, impact = np.zeros(10, np.int64), np.full(10, 999_999)
    [(_, scores)] = lexical_search.tile_scores(tiles, row, np.arange(10), impact, 1)
    assert scores[0, 0] == 10 * (1 << 31) * 999_999
