"""Remove lines that repeat an earlier line, up to one word.

Lines are compared by words.  Leaving out each word in turn gives a line's deletion
neighbourhood; two lines that differ in one word, changed, added or missing, share a
member of it.  Joining on hashes of these variants therefore finds every such pair.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.tables import saved

# A change of one word in five leaves a similarity of 0.8; shorter lines go only if they repeat exactly.
MIN_WORDS = 5


def _plain_lines(text: Column) -> Column:
    """The lines of a text in lower case, with spaces for other white space."""
    plain = F.lower(text)
    for blank in "\t\r\f\v":
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    return F.split(plain, "\n")


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _halves(words: Column) -> Column:
    """Hashes of a line's first and last half, also those of a line one word shorter, which a partner may be.

    One edit touches one half only, so lines one edit apart share the other.
    """
    n = F.size(words)
    lengths = [F.floor((n - less) / 2).cast("int") for less in (0, 1)]
    first = [F.xxhash64(F.lit(0), h, F.slice(words, F.lit(1), h)) for h in lengths]
    return F.array_distinct(F.array(*first, *[F.xxhash64(F.lit(1), h, F.slice(words, n - h + 1, h)) for h in lengths]))


def _rests(words: Column) -> Column:
    """Hashes of a line without each of its quarters, with the places where an edit can be.

    One edit touches one quarter only, so lines one edit apart share the three others.  The
    quarters are those of a line of the same length or one word shorter, which the
    partner may be; what follows the edited quarter is counted from the end.
    """
    n = F.size(words)
    entries = []
    for less in (0, 1):
        cut = [F.floor((n - less) * k / 4).cast("int") for k in range(5)]
        part = lambda k, shift, cut=cut: F.xxhash64(F.slice(words, cut[k] + shift + 1, cut[k + 1] - cut[k]))
        left = [part(k, 0) for k in range(3)]
        right = [part(k, less) for k in range(1, 4)]
        for k in range(4):
            key = F.xxhash64(F.lit(k), n - less, *left[:k], *right[k:])
            entries.append(F.struct(key.alias("rest"), cut[k].alias("low"), (cut[k + 1] + less - 1).alias("high")))
    return F.array(*entries)


def _without(words: Column, index: Column) -> Column:
    """The words without the one at ``index`` (from 0); -1 leaves all."""
    return F.when(index < 0, words).otherwise(F.concat(F.slice(words, F.lit(1), F.greatest(index, F.lit(0))), F.slice(words, index + 2, F.size(words))))


def _variants(words: Column, low: Column, high: Column) -> Column:
    """The deletion neighbourhood as ``(kind, index, key)``, in time linear in the words.

    Only the words from ``low`` to ``high`` are left out in turn.

    A key combines one hash per word and place by exclusive or, so leaving out a word
    changes the key of the previous variant in one place.  ``changed`` keys also hold the
    place of the missing word: lines that share one differ in that word.  A ``shorter``
    key equals the ``whole`` key of a line that lacks the word.
    """
    xor = lambda values, start: F.aggregate(values, start, lambda a, b: a.bitwiseXOR(b))
    zero = F.lit(0).cast("long")
    here = F.transform(words, lambda w, i: F.xxhash64(w, i))
    moved = F.transform(words, lambda w, i: F.xxhash64(w, i - 1))
    edited = lambda values: F.slice(values, low + 1, high - low + 1)
    # From here on only the words that can differ: the key with word i left out, for each i in turn.
    first = xor(F.slice(here, F.lit(1), low), xor(F.slice(moved, low + 1, F.size(words)), zero))
    steps = F.zip_with(edited(here), edited(moved), lambda a, b: F.struct(a.alias("here"), b.alias("moved")))
    before = F.aggregate(steps, F.array(first), lambda done, x: F.array_append(done, F.element_at(done, -1).bitwiseXOR(x["here"]).bitwiseXOR(x["moved"])))
    missing = F.zip_with(F.slice(before, F.lit(1), high - low + 1), edited(moved), lambda a, b: a.bitwiseXOR(b))
    entry = lambda kind, index, key: F.struct(F.lit(kind).alias("kind"), index.alias("index"), key.alias("key"))
    return F.concat(
        F.array(entry("whole", F.lit(-1), F.xxhash64(F.lit(-1), F.size(words), xor(here, zero)))),
        F.transform(missing, lambda key, i: entry("shorter", i + low, F.xxhash64(F.lit(-1), F.size(words) - 1, key))),
        F.transform(missing, lambda key, i: entry("changed", i + low, F.xxhash64(i + low, F.size(words), key))),
    )


def _sharing(keyed: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs more than once."""
    return keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key", "left_semi")


def _document() -> Column:
    """What tells documents apart: the id, and the text, since ids can be missing or repeat."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc, line_no`` of every line that repeats an earlier one, up to one word.

    ``doc`` is the document's id and a hash of its text, so that texts with one id keep lines
    of their own.  Earlier means a smaller ``doc`` (a missing id comes first), or a smaller
    line number in the same document.  A line goes even if the earlier line goes too.  Case
    and white space between words do not count.  Lines of fewer than five words, which
    include most lines in scripts without spaces, go only if all their words are the same;
    blank lines never go.
    """
    docs = docs.select(_document(), _plain_lines(F.col("text")).alias("lines"))
    # The words are made before the lines become rows, so that they are made once.
    worded = docs.select("doc", F.posexplode(F.transform("lines", _words)).alias("line_no", "words"))
    lines = saved(
        worded.where(F.array_join("words", "").rlike(r"(?U)\S")).select(
            F.struct("doc", "line_no").alias("place"),
            F.unhex(F.md5(F.array_join("words", " "))).alias("digest"),
            F.when(F.size("words") >= MIN_WORDS, _halves(F.col("words"))).alias("halves"),
        ),
        "line-digests",
    )
    # Equal lines first: one row stands for all of them from here on.
    distinct = saved(lines.groupBy("digest").agg(F.min("place").alias("place"), F.min("halves").alias("halves")), "distinct-lines")
    copies = lines.alias("a").join(distinct.alias("b"), "digest").where("a.place > b.place").select(F.col("a.place").alias("place"))

    # Few lines share a half with another one; only these are fetched again and compared by quarters.
    wanted = _sharing(distinct.select("place", F.explode("halves").alias("key"))).select("place").distinct()
    by_doc = wanted.groupBy("place.doc").agg(F.collect_list("place").alias("places"))
    candidates = saved(
        docs.join(by_doc, "doc")
        .select("lines", F.explode("places").alias("place"))
        .select("place", F.explode(F.array(_words(F.get("lines", F.col("place.line_no"))))).alias("words"))
        .distinct(),
        "candidate-lines",
    )
    rests = candidates.select("place", F.inline(_rests(F.col("words"))))
    edited = _sharing(rests.withColumnRenamed("rest", "key")).groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    texts = saved(candidates.join(edited, "place"), "compared-lines")

    variants = saved(texts.select("place", F.inline(_variants(F.col("words"), F.col("low"), F.col("high")))), "line-variants")
    earliest = variants.groupBy("key").agg(
        F.count("*").alias("n"),
        *[F.min(F.when(F.col("kind") == kind, F.struct("place", "index"))).alias(kind) for kind in ("whole", "shorter", "changed")],
    ).where("n > 1").drop("n")
    partner = F.when(F.col("kind") == "whole", F.col("shorter")).when(F.col("kind") == "shorter", F.col("whole")).otherwise(F.col("changed"))
    pairs = variants.join(earliest, "key").select("place", "index", partner.alias("earlier")).where("earlier.place < place")
    near = (
        pairs.join(texts.select("place", "words"), "place")
        .join(texts.select(F.col("place").alias("other"), F.col("words").alias("other_words")), F.col("earlier.place") == F.col("other"))
        .where(_without(F.col("words"), F.col("index")) == _without(F.col("other_words"), F.col("earlier.index")))
        .select("place")
        .distinct()
    )
    # The near repeats stand for all their copies, which are gone already.
    return copies.unionByName(near).select("place.*")


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """Each text without the lines that repeat an earlier line, up to one word.

    Returns one row per input row: ``doc_id, text, n_lines, n_removed``.  A null text is
    empty and has one line.  Rows that are equal in id and text lose the same lines.
    """
    removed = repeated_lines(docs).groupBy("doc").agg(F.collect_set("line_no").alias("removed"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.when(F.col("removed").isNull(), lines).otherwise(F.filter(lines, lambda _, i: ~F.array_contains("removed", i)))
    return (
        docs.select(_document(), "text")
        .join(removed, "doc", "left")
        .select("doc.doc_id", F.array_join(kept, "\n").alias("text"), F.size(lines).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
    )
