"""Aligned tokens against a plain account of shared token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlab.llm import alignment
from tests.llm.corpus import odd_rows, sentence, table


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.default_files()


def expected(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    """Counts, groups and link statistics of each text, token by token."""
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(files[0])
    slow.encode_special_tokens = True
    output_a = alignment.byte_level_encoder(files[0])[1]
    encode_b, output_b = alignment.piece_encoder(files[1])
    groups_of = []
    for text in texts:
        a = slow.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = encode_b([text])[0] if text else []
        spelled = [b"".join(out[i] for i in ids) for out, ids in ((output_a, a), (output_b, b))]
        if not text or spelled != [f" {text}".encode()] * 2:
            groups_of.append([])
            continue
        ends_a, ends_b = (np.cumsum([len(out[i]) for i in ids]).tolist() for out, ids in ((output_a, a), (output_b, b)))
        groups, low = [], 0
        for high in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple([i for i, end in zip(ids, ends, strict=True) if low < end <= high] for ids, ends in ((a, ends_a), (b, ends_b))))
            low = high
        groups_of.append(groups)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in groups_of]
    held = Counter(link for own in links for link in set(own))
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
            len(own),
            sum(held[link] == highest[link[0]] for link in own),
            sum(held[link] for link in own),
        )
        for groups, own in zip(groups_of, links, strict=True)
    ]


def rated(docs, files: tuple[str, str]) -> dict[int, list[tuple]]:
    rows = alignment.rate_links(alignment.align(docs, *files), alignment.vocabulary_size(files[1])).collect()
    found = defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum))
    return found


def test_groups_and_links_match_shared_ends(spark, files, monkeypatch):
    texts = [t for _, t, *_ in odd_rows() if len(t or "") < 10_000]
    texts += [sentence(i, 40, "de" if i % 2 else "en") + "\n\n  x" for i in range(12)]
    texts += ["<|endoftext|> <s>naïve</s>", "漢字かな交じり文、長い。" * 3, "unaffordable antidisestablishmentarianism", "a ▁ b", "tab\tand\x00zero", "é" * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = rated(docs.withColumn("links", F.lit("x")), files)
    assert [found[i] for i in range(len(texts))] == [[row] for row in expected(texts, files)]


def test_large_groups_count_equal_tokens_first():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 400)
    group_a, group_b = np.repeat([0, 1], [250, 50]), np.repeat([0, 1], [395, 5])
    links, times = alignment._links(a, b, group_a, group_b, np.array([0, 0]), 9)
    pairs = Counter(x * 9 + y for g in (0, 1) for x in a[group_a == g].tolist() for y in b[group_b == g].tolist())
    assert dict(zip(links.tolist(), times.tolist(), strict=True)) == pairs


def test_long_runs_of_spaces_are_encoded(files):
    encode, output = alignment.byte_level_encoder(files[0])
    text = " " * 1_500_000 + "x"
    assert hashlib.sha256(b"".join(output[i] for i in encode([text])[0])).digest() == hashlib.sha256(text.encode()).digest()


def test_missing_ids_and_empty_tables(spark, files):
    docs = table(spark, [(None, "one text"), (None, "one text"), (3, None)])
    found = rated(docs, files)
    assert len(found[None]) == 2 and found[None][0] == found[None][1] and found[None][0][4] > 0
    assert found[3] == [(0, 0, 0, "", 0, 0, 0)]
    assert rated(docs.where("doc_id > 5"), files) == {}
