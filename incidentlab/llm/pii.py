"""Find personal data, and the words that would still reveal it once it is masked.

Addresses, card and phone numbers are found by their form.  Masking them is not
enough when a word of the same text hardly occurs elsewhere: it identifies the same person.
How strongly a word discloses an entity is measured over the corpus, as their
pointwise mutual information divided by the entity's own information: 1 means the
word occurs with that entity alone, 0 that it tells nothing about it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.tables import saved

KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = "generalise", "remove"
_ALL_KINDS = (*KINDS, GENERALISE, REMOVE)
# Words that a task holds before it passes them on.
_HELD_WORDS = 200_000

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
# Chinese and Japanese put no spaces between words: there every two neighbours count as one.
_JOINED = "\u3041-\u3096\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_JOINED = re.compile(f"[{_JOINED}]")
_WORD = re.compile(f"[^\\W\\d_{_JOINED}]+|([{_JOINED}])(?=[{_JOINED}])|(?<![{_JOINED}])[{_JOINED}]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Every address starts where the run of allowed characters before its @ starts."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL_CHARS))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def find_entities(text: str) -> list[Span]:
    """Entities by form as ``(kind, start, end)`` in code points, by start and then kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def entity_groups(kind: str, text: str) -> list[str]:
    """An entity and the ever wider groups it belongs to, ending with its kind.

    These are the mail domain and those above it, the networks of an address, the issuer of a card,
    and the area and country of a phone number by its first digits.
    """
    if kind == "email":
        labels = text.lower().partition("@")[2].split(".")
        names = [text.lower(), *("@" + ".".join(labels[i:]) for i in range(len(labels) - 1))]
    elif kind == "ip":
        parts = [str(int(x)) for x in text.split(".")]
        names = [".".join(parts[:n]) for n in (4, 3, 2, 1)]
    else:
        digits = "".join(_DIGIT.findall(text))
        names = [digits, *(digits[:n] + "..." for n in ((6,) if kind == "card" else (7, 4, 2)))]
    return [*(f"{kind}:{name}" for name in names), kind]


def word_spans(text: str) -> Iterator[tuple[int, int]]:
    """Where the words of a text are, of any length."""
    for m in _WORD.finditer(text):
        yield m.start(), m.end() + (m.lastindex == 1)


def distinct_words(text: str) -> set[str]:
    """The words of a text in lower case."""
    if _HAS_JOINED.search(text):
        return {text[a:b].lower() for a, b in word_spans(text)}
    return {word.lower() for word in set(_LETTERS.findall(text))}


def words_beside(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Where the words are that no entity overlaps; ``spans`` are sorted by start."""
    starts, ends = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max))
    for a, b in word_spans(text):
        earlier = bisect_left(starts, b)
        if not earlier or ends[earlier - 1] <= a:
            yield a, b


_SPAN = "struct<kind: string, start: int, end: int>"
_SCAN_SCHEMA = (
    f"doc_id long, spans array<{_SPAN}>, entities array<array<string>>, words array<struct<term: string, start: int, end: int>>, "
    "term string, n long, docs long"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its entities and, if it has any, its words; and word counts."""
    schema = pa.schema([
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
        ("entities", pa.list_(pa.list_(pa.string()))),
        ("words", pa.list_(pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
        ("term", pa.string()),
        ("n", pa.int64()),
        ("docs", pa.int64()),
    ])
    words: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        rows = [{"term": t, "n": n} for t, n in words.items()]
        words.clear()
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words.update(distinct_words(text))
            spans = find_entities(text)
            beside = [{"term": text[a:b].lower(), "start": a, "end": b} for a, b in words_beside(text, spans)] if spans else []
            rows.append({
                "doc_id": doc_id,
                "spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans],
                "entities": sorted({groups[0]: groups for groups in (entity_groups(kind, text[a:b]) for kind, a, b in spans)}.values()),
                "words": beside,
                "docs": 1,
            })
            held += len(beside)
            if held > _HELD_WORDS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
            if len(words) > _HELD_WORDS:
                yield counted()
        yield pa.RecordBatch.from_pylist(rows, schema)
    yield counted()


def find_private_spans(
    docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, min_documents: int = 3
) -> DataFrame:
    """All spans of each whole text that personal data or disclosing words take.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``kind, start,
    end`` in code points (end exclusive) by start and then kind.  Besides the kinds
    found by form, every word of a text with an entity is marked ``generalise`` or
    ``remove`` when it discloses that entity to at least ``generalise_at`` or ``remove_at``
    and both occur together in ``min_documents`` documents or more: any rare word of a
    single text would seem to disclose what stands there.  For the same reason an entity in
    fewer documents is judged by the narrowest of its groups that has as many, such as its mail
    domain, see :func:`entity_groups`.  Null texts are empty and have no spans; rows that repeat
    a ``doc_id`` are scanned separately.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = saved(texts.mapInArrow(_scan, _SCAN_SCHEMA).withColumn("row", F.monotonically_increasing_id()), "private-spans")
    by_doc = scanned.where("docs IS NOT NULL").select("row", "doc_id", "spans", "entities", "words")
    total = by_doc.count()
    named = by_doc.where(F.size("entities") > 0).select("row", "entities", "words")
    # Entities and words are counted by their 64-bit hashes, which take a third of the room.
    steps = named.select("row", F.explode("entities").alias("groups")).select(
        "row", F.col("groups")[0].alias("found"), F.posexplode("groups").alias("width", "name")
    )
    steps = steps.select("row", "found", "width", F.xxhash64("name").alias("entity"))
    entities = steps.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    entities = saved(entities.where(F.col("n_entity") >= min_documents), "personal-entities")
    holders = steps.join(entities, "entity").groupBy("row", "found").agg(F.min_by("entity", "width").alias("entity"))
    holders = saved(holders.select("row", "entity").distinct(), "entity-documents")
    beside = holders.join(named.select("row", "words"), "row")
    terms = scanned.where("term IS NOT NULL").groupBy(F.xxhash64("term").alias("term")).agg(F.sum("n").alias("n_term"))
    pairs = (
        beside.select("entity", F.explode(F.array_distinct(F.transform("words.term", lambda t: F.xxhash64(t)))).alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") >= min_documents)
    )
    information = F.log(F.lit(float(total)) / F.col("n_entity"))
    disclosure = F.lit(1.0) - F.log(F.col("n_term") / F.col("n_both")) / information
    telling = (
        pairs.join(entities, "entity")
        .join(terms, "term")
        .where(F.col("n_entity") < total)
        .select("entity", "term", F.when(disclosure >= remove_at, REMOVE).when(disclosure >= generalise_at, GENERALISE).alias("kind"))
        .where("kind IS NOT NULL")
    )
    # Written out, so that Spark knows its size: mostly small enough to leave the words where they are.
    telling = saved(telling, "telling-words")
    # Of several entities beside one word the strongest mark counts.
    marked = (
        beside.select("row", "entity", F.inline("words"))
        .withColumn("term", F.xxhash64("term"))
        .join(telling, ["entity", "term"])
        .groupBy("row", "start", "end")
        .agg(F.max("kind").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    order = F.array(*[F.lit(k) for k in _ALL_KINDS])
    spans = F.concat("spans", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s.alias("span")))
    return by_doc.join(marked, "row", "left").select("doc_id", F.transform(F.array_sort(keyed), lambda x: x["span"]).alias("spans"))


def redact(text: str, spans: list[Span]) -> str:
    """The text with entities named by kind, telling words generalised or taken out."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start < at:
            at = max(at, end)
            continue
        parts += [text[at:start], {REMOVE: "", GENERALISE: "[word]"}.get(kind, f"[{kind}]")]
        at = end
    return "".join([*parts, text[at:]])
