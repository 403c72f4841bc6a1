"""Rebuild conversations from messages that quote what they answer.

The quoted levels of a message tell which message it answers: level one repeats the
text of its parent, level two that of the parent's parent, and so on.  Hashing this
chain finds the parent even when short answers ("Thanks.") occur in many threads.
Who quotes only parts of a message is linked by the lines and paragraphs that both hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from incidentlab.llm.tables import saved

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
_BLANK_LINES = re.compile(r"\n\s*\n")
_INTRODUCTION = re.compile(r"[ \t]*On\b.{0,200}\bwrote:[ \t]*")


def parse_levels(text: str) -> list[str]:
    """The text of every quote level, from the message's own words (level 0) inwards.

    A line's level is the number of ``>`` before it.  A line "On ... wrote:" that
    introduces a deeper level belongs to no text.
    """
    lines = []
    for line in text.splitlines():
        quote = _QUOTE.match(line)
        lines.append((quote[1].count(">"), line[quote.end() :]) if quote else (0, line))
    levels: list[list[str]] = [[] for _ in range(1 + max((n for n, _ in lines), default=0))]
    for i, (level, line) in enumerate(lines):
        if not (_INTRODUCTION.fullmatch(line) and i + 1 < len(lines) and lines[i + 1][0] > level):
            levels[level].append(line)
    return ["\n".join(x).strip() for x in levels]


def chain_keys(levels: list[str]) -> list[str]:
    """A hash for each length of the chain of texts, ignoring case and white space."""
    keys, running = [], hashlib.sha256()
    for text in levels:
        running.update(" ".join(text.lower().split()).encode() + b"\n")
        keys.append(running.hexdigest())
    return keys


def unit_keys(levels: list[str]) -> list[int]:
    """Sorted hashes of all lines and paragraphs with their level, ignoring case and white space.

    They are odd for the first level and even for all others.
    """
    found = set()
    for level, text in enumerate(levels):
        for unit in {" ".join(x.lower().split()) for x in (*text.split("\n"), *_BLANK_LINES.split(text))} - {""}:
            digest = hashlib.blake2b(f"{level} {unit}".encode(), digest_size=8).digest()
            found.add(int.from_bytes(digest, "big", signed=True) & ~1 | (level == 0))
    return sorted(found)


def link_quotes(messages: DataFrame) -> DataFrame:
    """Link every message to the one it quotes and name its conversation.

    ``messages`` has ``message_id``, in order of arrival, and ``text``.  Returns one row
    per input row: ``message_id, conversation_id`` (the first message of the thread),
    ``parent_id`` (null for a first message), ``depth`` (answers between the two) and
    ``text`` without quotes.  Sorting by conversation, depth and id gives the order of
    replies.  The parent is the earliest message whose text, followed by its own quotes,
    equals the quoted chain.  If there is none, it is an earlier message that wrote a quoted
    line or paragraph, see ``_by_parts``; a message that quotes nothing known starts a
    conversation.
    A null text is empty; other columns are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [parse_levels(text) for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([x[0] for x in levels], pa.string()),
                pa.array([chain_keys(x) for x in levels], pa.list_(pa.string())),
                pa.array([chain_keys(x[1:])[-1] if len(x) > 1 else None for x in levels], pa.string()),
                pa.array([unit_keys(x) for x in levels], pa.list_(pa.int64())),
                pa.array([unit_keys(x[1:]) for x in levels], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["message_id", "text", "own_keys", "quoted_key", "own_units", "quoted_units"])

    parsed = saved(
        messages.select(F.col("message_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
            parse,
            "message_id long, text string, own_keys array<string>, quoted_key string, own_units array<long>, quoted_units array<long>",
        ),
        "parsed-messages",
    )
    originals = parsed.select("message_id", F.explode("own_keys").alias("key")).groupBy("key").agg(F.min("message_id").alias("original"))
    answers = parsed.where("quoted_key IS NOT NULL").select("message_id", "quoted_key").distinct()
    parents = (
        answers.join(originals, F.col("quoted_key") == F.col("key"))
        .where("original < message_id")
        .groupBy("message_id")
        .agg(F.min("original").alias("parent_id"))
    )
    whole = saved(parents, "message-parents")
    open_answers = parsed.where(F.size("quoted_units") > 0).join(whole, "message_id", "left_anti")
    threads = _roots(saved(whole.unionByName(_by_parts(open_answers, parsed)), "message-parents"))
    return parsed.join(threads, "message_id", "left").select(
        "message_id",
        F.coalesce("root", "message_id").alias("conversation_id"),
        "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "text",
    )


def _by_parts(answers: DataFrame, messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of answers that quote only parts of earlier messages.

    Compared are the first writer of every quoted line and paragraph and all writers of
    the rarest one.  The parent shares most of them with the quote, deeper levels
    included, and wrote at least one itself; of equals it is the earliest.  Only parts
    that are both quoted and written tell anything, so quotes that agree in these are
    compared once, and so are messages: one common line does not pair all who quote it
    with all who wrote it.
    """
    answers = answers.select("message_id", F.xxhash64("quoted_units").alias("quote"), "quoted_units")
    quoted = answers.groupBy("quote").agg(F.first("quoted_units").alias("units")).select("quote", F.explode("units").alias("unit"))
    texts = messages.groupBy(F.xxhash64("own_units").alias("same")).agg(F.min("message_id").alias("original"), F.first("own_units").alias("units"))
    written = texts.select("same", "original", F.explode("units").alias("unit")).join(quoted.select("unit").distinct(), "unit", "left_semi")
    written = saved(written, "quoted-lines")
    sources = _alike(written.groupBy("same", "original")).groupBy("form").agg(F.min("original").alias("original"), F.first("units").alias("units"))
    sources = saved(sources, "quoted-messages")
    quotes = saved(_alike(quoted.join(written.select("unit").distinct(), "unit", "left_semi").groupBy("quote")), "partial-quotes")
    asked = saved(quotes.groupBy(F.col("form").alias("asked")).agg(F.first("units").alias("asked_units")), "distinct-quotes")

    lines = sources.select("form", "original", F.explode("units").alias("unit"))
    writers = lines.groupBy("unit").agg(F.count("*").alias("n"), F.min_by("form", F.struct("original", "form")).alias("first"))
    known = (
        asked.select("asked", F.explode("asked_units").alias("unit"))
        .join(writers, "unit")
        .groupBy("asked")
        .agg(F.min(F.struct("n", "unit"))["unit"].alias("unit"), F.collect_set(F.when(F.col("unit") % 2 != 0, F.col("first"))).alias("firsts"))
    )
    known = saved(known, "quoted-parts")
    candidates = known.join(lines, "unit").select("asked", "form").union(known.select("asked", F.explode("firsts"))).distinct()
    shared = (
        candidates.join(asked, "asked")
        .join(sources, "form")
        .select("asked", "original", F.array_intersect("units", "asked_units").alias("units"))
        .where(F.exists("units", lambda unit: unit % 2 != 0))
        .groupBy("asked", F.size("units").alias("n"))
        .agg(F.min("original").alias("original"))
    )
    return (
        answers.join(quotes.select("quote", F.col("form").alias("asked")), "quote")
        .join(shared, "asked")
        .where("original < message_id")
        .groupBy("message_id")
        .agg(F.max_by("original", F.struct("n", -F.col("original"))).alias("parent_id"))
    )


def _alike(parts: GroupedData) -> DataFrame:
    """The sorted ``units`` of every group, and ``form``, which is the same for equal ones."""
    return parts.agg(F.array_sort(F.collect_list("unit")).alias("units")).withColumn("form", F.xxhash64("units"))


def _roots(parents: DataFrame) -> DataFrame:
    """Follow all links to their ends, doubling the distance in every pass.

    Messages that have reached their first message are set aside, so that one long
    thread does not move the short ones again.
    """
    going = parents.select("message_id", "parent_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("ended"))
    arrived = going.limit(0)
    while True:
        further = going.unionByName(arrived).select(
            F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("ended").alias("next_ended")
        )
        joined = saved(
            going.join(further, "root", "left").select(
                "message_id",
                "parent_id",
                F.coalesce("next", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            ),
            "message-roots",
        )
        arrived, going = arrived.unionByName(joined.where("ended")), joined.where("NOT ended")
        if going.isEmpty():
            return arrived.drop("ended")
