"""Language, personal data, segmentation, threads and mixing on small texts."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest

from incidentlab.llm import language_id, mixing, pii, quoted_threads, tokenization
from tests.llm.corpus import odd_rows, sentence, table


def test_languages_of_held_out_texts(spark):
    rows = [(i, sentence(i, 30, lang), lang) for i in range(200, 260) for lang in ("en", "de")]
    model = language_id.fit_filter(table(spark, rows))
    unseen = [(i, sentence(i, 12, "de" if i % 2 else "en")) for i in range(40)]
    got = {r.doc_id: r for r in language_id.predict_language(table(spark, unseen), model).collect()}
    assert all(got[i].lang_pred == ("de" if i % 2 else "en") and 0 < got[i].score <= 1 for i in range(40))
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_language(table(spark, odd_rows()), model).collect()}
    assert [odd[i] for i in (1, 2, 3, 7)] == ["und"] * 4 and odd[6] == "en"


def test_many_and_rare_languages_are_all_learned(spark):
    def text(language: int, seed: int) -> str:
        letters = random.Random(language)
        words = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)]
        return " ".join(random.Random(seed).sample(words, 9))

    rows = [(i, text(i, i), f"l{i}") for i in range(1, 131)] + [(1000 + i, text(0, i), "l0") for i in range(400)]
    model = language_id.fit_filter(table(spark, rows), max_documents=20)
    assert len(model.languages) == 131 and model.languages[0] == "l0"
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(table(spark, rows), model).collect()}
    assert got == {r[0]: r[2] for r in rows}


def test_languages_without_labels(spark):
    docs = table(spark, [(1, "some text"), (2, None)])
    assert {r.lang_pred for r in language_id.predict_language(docs, language_id.fit_on_documents(docs)).collect()} == {"und"}


# All addresses and numbers below are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PRIVATE = [
    "ü a.b@c.de, x@@y.z q@r. a@b@c.org and.34@mail7.example.com",
    "1.2.3.4.5 and 300.1.1.1 or 1.2.3.004; 10.0.0.256 00010.1.1.1",
    "4539 1488 0343 6467, 4539148803436468 4539-1488-0343-6467-1",
    "+1 (377) 555-0271 +44 20 7946 0958x +1 +12 3 (4) +49-30-1234567890123456",
    "",
]


@pytest.mark.parametrize("text", PRIVATE)
def test_entities_match_the_patterns(text):
    expected = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and pii.luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if fits:
                expected.append((kind, *m.span()))
    order = list(PATTERNS)
    assert pii.find_entities(text) == sorted(expected, key=lambda s: (s[1], order.index(s[0])))


def test_words_that_disclose_an_entity_are_marked(spark):
    told = [(i, f"{sentence(i, 12)} Zanzibaria jo@mail.example {sentence(i + 9, 12)}") for i in range(5)]
    clean = [(i, sentence(i, 30)) for i in range(10, 90)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_private_spans(table(spark, told + clean)).collect()}
    assert all(not found[i] for i, _ in clean)
    for i, text in told:
        assert {text[a:b] for kind, a, b in found[i] if kind == pii.REMOVE} == {"Zanzibaria"}
        assert "Zanzibaria" not in pii.redact(text, found[i]) and "[email]" in pii.redact(text, found[i])
    assert {len(r.spans) for r in pii.find_private_spans(table(spark, odd_rows())).collect()} == {0}


def test_short_and_distant_words_disclose_too(spark):
    # The names and the address are made up for the test.
    told = [(i, f"Lee {sentence(i, 80)} jo@mail.example {sentence(i + 9, 80)} 住在王伟。") for i in range(5)]
    clean = [(i, f"{sentence(i, 30)} 住在") for i in range(10, 90)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_private_spans(table(spark, told + clean)).collect()}
    assert all(not found[i] for i, _ in clean)
    for i, text in told:
        assert {text[a:b] for kind, a, b in found[i] if kind == pii.REMOVE} == {"Lee", "在王", "王伟"}


def test_disclosure_of_every_pair(spark):
    # Names and addresses are made up for the test; most addresses occur once.
    pick = random.Random(5)
    names = [f"name{chr(97 + i)}" for i in range(12)]
    docs = []
    for i in range(240):
        words = [pick.choice(names[: 1 + i % 12]) if pick.random() < 0.1 else w for w in sentence(i, 12).split()]
        found = [f"u{i}@m{i % 4}.example.net", f"10.0.{i % 5}.{i % 250}", "jo@mail.example", f"+44 20 7946 {1000 + i}"][i % 4] if i % 3 == 0 else ""
        docs.append((i, f"{' '.join(words)} {'only' + chr(97 + i % 4) if found or i % 21 == 1 and i % 4 else ''} {found}"))
    groups, terms = {}, {}
    for i, text in docs:
        terms[i] = {w for w in text.split() if w.isalpha() or w[:4] == "name"}
        groups[i] = [pii.entity_groups(kind, text[a:b]) for kind, a, b in pii.find_entities(text)]
    holding = {g: {i for i in groups if any(g in x for x in groups[i])} for x in groups.values() for y in x for g in y}
    expected = {}
    for i in groups:
        for ladder in groups[i]:
            entity = holding[next(g for g in ladder if len(holding[g]) >= 3)]
            for term in terms[i]:
                having = {j for j in terms if term in terms[j]}
                both = len(having & entity)
                if both >= 3:
                    told = 1 - math.log(len(having) / both) / math.log(len(docs) / len(entity))
                    if told >= 0.8:
                        expected[i, term] = pii.REMOVE if told >= 0.95 else pii.GENERALISE
    text_of = dict(docs)
    rows = pii.find_private_spans(table(spark, docs)).collect()
    got = {(r.doc_id, text_of[r.doc_id][a:b]): kind for r in rows for kind, a, b in r.spans if kind not in pii.KINDS}
    assert got == expected and len(set(expected.values())) == 2


@pytest.fixture(scope="module")
def model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenization.default_model_file()


def test_segmentations_decode_to_their_text(spark, model_file):
    rows = odd_rows()
    encoded = tokenization.encode(table(spark, rows), model_file, k=3)
    decoded = tokenization.decode(encoded, model_file).collect()
    texts = {i: t or "" for i, t, *_ in rows}
    assert all(r.text == texts[r.doc_id] for r in decoded)
    assert {r.doc_id for r in decoded} == set(texts)
    assert len({(r.doc_id, tuple(r.pieces)) for r in decoded if r.doc_id == 6}) == 3
    assert sorted(map(tuple, encoded.select("doc_id", "sample", "pieces").collect())) == sorted((r.doc_id, r.sample, r.pieces) for r in decoded)


def test_parts_follow_the_pattern(model_file):
    texts = [" a1b  c\n\n d, e² ", "", "  \n", "Ⅷ漢字, ½x\t\ry  ", " " + sentence(1, 30)]
    points, begins, n_parts = tokenization.vocabulary(model_file).split(texts)
    expected = [tokenization._FINE_PARTS.findall(t) for t in texts]
    borders = [*begins.tolist(), len(points)]
    assert ["".join(texts)[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)] == sum(expected, [])
    assert n_parts.tolist() == [len(x) for x in expected]


def test_only_beginnings_of_pieces_are_looked_up(model_file, monkeypatch):
    vocab, looked_up, place = tokenization.vocabulary(model_file), [], tokenization._filter_place
    monkeypatch.setattr(tokenization, "_filter_place", lambda keys: looked_up.append(len(keys)) or place(keys))
    # Made-up words that hardly hold a longer piece.
    text = " ".join("".join("qxzjvkw"[(i * i + i * j + j) % 7] for j in range(40)) for i in range(50))
    tokenization.sample_segmentations([text], np.arange(1), 2, vocab)
    assert 0 < sum(looked_up) < 5 * len(text)


def test_samples_follow_the_lattice_distribution(model_file):
    vocab, n = tokenization.vocabulary(model_file), 8_000
    drawn = tokenization.sample_segmentations(["other"] * n, np.arange(n), 3, vocab)
    first, chance = {}, {}
    for samples in drawn:
        assert len({tuple(p) for p, _, _ in samples}) == len(samples) == 3
        first[tuple(samples[0][0])] = first.get(tuple(samples[0][0]), 0) + 1
        chance |= {tuple(p): np.exp(log_p) for p, log_p, _ in samples}
    for pieces, p in chance.items():
        assert abs(first.get(pieces, 0) / n - p) < 5 * np.sqrt(p * (1 - p) / n) + 1e-3


def test_threads_are_rebuilt_from_quotes(spark):
    mails = [
        (1, "Shall we meet?"),
        (2, "Yes.\n\nOn Monday Ann wrote:\n> Shall we meet?"),
        (3, "Fine.\n> Yes.\n> > Shall we  MEET?"),
        (4, "Did you see it?"),
        (5, "Yes.\n> Did you see it?"),
        (6, "Good.\n>> Did you see it?\n> Yes."),
        (7, "Answer to a lost mail\n> never seen"),
        (8, None),
        (8, None),
    ]
    got = quoted_threads.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert sorted({(r.message_id, r.conversation_id, r.parent_id or 0, r.depth) for r in got}) == [
        (1, 1, 0, 0), (2, 1, 1, 1), (3, 1, 2, 2), (4, 4, 0, 0), (5, 4, 4, 1), (6, 4, 5, 2), (7, 7, 0, 0), (8, 8, 0, 0),
    ]
    assert {r.message_id: r.text for r in got}[2] == "Yes." and len(got) == 9


def test_partial_quotes_find_their_message(spark):
    # The mails are made up for the test.
    mails = [
        (1, "Hello,\nthe roof leaks.\n\nWho can\nrepair it?"),
        (2, "Hello,\nthe lift is stuck."),
        (3, "I can.\n> Who can repair it?"),
        (4, "Since when?\n> hello,\n> the lift is  stuck.\n> (shortened)"),
        (5, "Both are known.\n> the roof leaks.\nand\n> the lift is stuck."),
        (6, "Thanks.\n> I can.\n> > Who can"),
        (7, "Thanks.\n> Since when?\n> > the lift is stuck."),
        (8, "Welcome.\n> Thanks.\n> > Since when?"),
        (9, "Early\n> written later"),
        (10, "written later\nthan quoted"),
    ]
    got = quoted_threads.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 3, 7: 4, 8: 7, 9: None, 10: None}
    assert {r.message_id: r.conversation_id for r in got}[8] == 2


def test_a_common_line_links_to_its_first_writer(spark):
    # The mails are made up for the test.
    n = 300
    mails = [(i, f"Note {i} is done.\nThanks.") for i in range(n)]
    mails += [(n + i, f"Reply {i}.\n> Note {i} was done.\n> Thanks.") for i in range(n)]
    mails += [(2 * n + i, f"Other {i}.\n> Note {i} is done.\n> shortened") for i in range(n)]
    got = quoted_threads.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {
        i: None if i < n else 0 if i < 2 * n else i - 2 * n for i in range(3 * n)
    }


def test_sources_meet_their_targets(spark):
    rows = [(i, sentence(i, 5 + i * i % 60), None, "abcd"[i % 4] if i % 9 else None) for i in range(400)]
    mix = mixing.mix_sources(table(spark, rows + [(900, None, None, "a")])).collect()
    taken, size, target = {}, {}, {}
    source = {r[0]: r[3] for r in rows} | {900: "a"}
    for r in mix:
        assert r.taken in (0, r.size, 2 * r.size)
        s = source[r.doc_id]
        taken[s], size[s], target[s] = taken.get(s, 0) + r.taken, size.get(s, 0) + r.size, r.target
    assert len(mix) == 401 and all(r.source_size == size[source[r.doc_id]] for r in mix)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mixing.mix_sources(table(spark, rows[::-1] + [(900, None, None, "a")])).collect()
    assert sorted(map(tuple, mix)) == sorted(map(tuple, again))


@pytest.mark.parametrize(("lengths", "counts", "budget", "best"), [([3, 5], [2, 2], 11, 11), ([10], [3], 16, 20), ([10], [3], 14, 10), ([7, 0], [1, 5], 0, 0)])
def test_lengths_fit_the_budget(lengths, counts, budget, best):
    taken = mixing.fit_lengths(lengths, counts, budget)
    assert sum(n * t for n, t in zip(lengths, taken, strict=True)) == best
    assert all(0 <= t <= c for t, c in zip(taken, counts, strict=True))


def test_empty_tables(spark, model_file):
    empty = table(spark, [])
    assert mixing.mix_sources(empty).count() == 0
    assert pii.find_private_spans(empty).count() == 0
    assert tokenization.encode(empty, model_file).count() == 0
    assert quoted_threads.link_quotes(spark.createDataFrame([], "message_id long, text string")).count() == 0
    assert language_id.predict_language(empty, language_id.fit_on_documents(empty)).count() == 0
