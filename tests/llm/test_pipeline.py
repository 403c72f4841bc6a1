"""The corpus pipeline as a whole, and its mixing stage on missing and repeated ids."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

import corpus_pipeline
from incidentlab.llm import mixing
from tests.llm.corpus import sentence, table


def test_missing_and_repeated_ids_do_not_change_a_mix(spark):
    texts = [(sentence(i, 5 + i % 9), "abc"[i % 7 % 3]) for i in range(90)]
    named = table(spark, [(i, text, None, source) for i, (text, source) in enumerate(texts)])
    docs = table(spark, [(i % 4 or None, text, None, source) for i, (text, source) in enumerate(texts)] + [(1, None, None, "a")])
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    targets = {s: t for s, t in mixing.mix_sources(named.withColumnRenamed("lang", "x")).join(named.select("doc_id", "source"), "doc_id").select("source", "target").distinct().collect()}
    assert all(abs(words[s] - target) <= 5 for s, target in targets.items())


def test_all_stages_in_turn(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    good = [(i, sentence(i, 30), "en", "ab"[i % 2]) for i in range(30)]
    odd = [(1, good[1][1], "en", "b"), (None, good[2][1].upper(), None, "a"), (99, sentence(3, 30) + " light", None, None), (40, "12345", "en", "a"), (41, None, "en", "a")]
    folder = tempfile.mkdtemp(prefix="corpus-")
    table(spark, good + odd).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    found = Counter(r.doc_id for r in rows)
    assert {40, 41} & found.keys() == set() and found.keys() <= {None, 99, *range(30)}
    assert all(n % 2 == 0 for n in found.values()) and max(found.values()) == 4
    # A document mixed in twice is cut in other ways the second time.
    twice = [i for i, n in found.items() if n == 4]
    assert any(len({tuple(r.pieces) for r in rows if r.doc_id == i}) > 2 for i in twice)
