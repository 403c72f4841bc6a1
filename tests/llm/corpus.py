"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, score string"
WORDS = {
    "en": "the of and water house through which there where other with under should light",
    "de": "und der die nicht wasser schon durch welche zwischen haus licht unter sollen",
}


def sentence(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang].split()) for _ in range(words))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from ``(doc_id, text, lang, source)``, with columns whose names clash with results."""
    full = [(*(r + (None,) * (4 - len(r))), 0, False, "x") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple]:
    """Null and empty texts, blanks, repeated rows, one very long text and one without letters."""
    return [
        (1, None, "en", None),
        (2, "", "en", "a"),
        (3, " \n\t ", None, "a"),
        (4, "Same text.", "en", "b"),
        (4, "Same text.", "en", "b"),
        (5, "SAME text.", None, "b"),
        (6, sentence(1, 20_000), "en", "a"),
        (7, "12345 !!", "en", "a"),
        (8, "ÄÖ ★▁ x́ 漢字 \U0001f600", "de", "c"),
    ]
