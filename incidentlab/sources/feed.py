"""Parsing and validation of raw incident feed lines.

A feed line is one CSV record without header:

    eventid,event_date,country_txt,region_txt,city,attacktype1_txt,weaptype1_txt,nkill,nwound,success,summary

Fields holding commas, quotes or line breaks are enclosed in double quotes
with inner quotes doubled; an empty field is NULL.  Lines are split with
regular expressions evaluated in the JVM, so parsing runs inside generated
code at scan speed and never needs a Python worker.  The same functions
serve the batch ingest and the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_FIELDS = (
    "eventid",
    "event_date",
    "country_txt",
    "region_txt",
    "city",
    "attacktype1_txt",
    "weaptype1_txt",
    "nkill",
    "nwound",
    "success",
    "summary",
)

# One CSV field: quoted with doubled inner quotes, or unquoted without commas and quotes.
FIELD_PATTERN = r'"(?:[^"]|"")*"|[^,"]*'
# The same field with possessive quantifiers: the JVM scans each field once, never backtracks.
# The line gets a comma in front, so that every field follows one, an empty first field too.
FIELD_SPLIT_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'

EVENTID_PATTERN = r"^[0-9]{1,18}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COUNT_PATTERN = r"^[0-9]+\z"

PARSED_COLUMNS = (
    "feed_id",
    "received_at",
    "eventid",
    "event_date",
    "country_txt",
    "region_txt",
    "city",
    "attacktype1_txt",
    "weaptype1_txt",
    "nkill",
    "nwound",
    "success",
    "summary",
)


def _unquote(f: Column) -> Column:
    """Field text without its enclosing quotes and with doubled quotes undone; '' becomes NULL."""
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    text = F.when(f.startswith('"'), inner).otherwise(f)
    return F.when(text != "", text)


def parse_feed_lines(df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add the typed fields of every line and ``reason``.

    The line is split once with a single regular expression; it is well
    formed exactly when its fields joined by commas give the line back
    (a stray or unclosed quote makes the split skip characters).  ``reason``
    is NULL for a valid line, else the first rule it breaks: 'bad_quoting',
    'field_count', 'bad_eventid', 'bad_date', 'bad_count' or 'bad_success'.
    """
    line = F.col(line_col)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_SPLIT_PATTERN), 1)
    df = df.withColumn("_fields", fields).withColumn(
        "_well_formed", F.coalesce(F.array_join(F.col("_fields"), ",") == line, F.lit(False))
    )
    df = df.withColumn("_values", F.transform(F.col("_fields"), _unquote))
    texts = {f"f_{name}": F.get(F.col("_values"), i) for i, name in enumerate(FEED_FIELDS)}
    df = df.withColumns(texts)
    eventid, date = F.col("f_eventid"), F.col("f_event_date")
    nkill, nwound, success = F.col("f_nkill"), F.col("f_nwound"), F.col("f_success")
    event_date = F.when(date.rlike(DATE_PATTERN), F.try_to_date(date, "yyyy-MM-dd"))

    def count_ok(c: Column) -> Column:
        return c.isNull() | c.rlike(COUNT_PATTERN)

    reason = (
        F.when(~F.col("_well_formed"), F.lit("bad_quoting"))
        .when(F.size("_fields") != len(FEED_FIELDS), F.lit("field_count"))
        .when(eventid.isNull() | ~eventid.rlike(EVENTID_PATTERN), F.lit("bad_eventid"))
        .when(event_date.isNull(), F.lit("bad_date"))
        .when(~count_ok(nkill) | ~count_ok(nwound), F.lit("bad_count"))
        .when(success.isNotNull() & ~success.isin("0", "1"), F.lit("bad_success"))
    )
    return df.withColumns(
        {
            "reason": reason,
            "eventid": eventid.try_cast("long"),
            "event_date": event_date,
            "country_txt": F.col("f_country_txt"),
            "region_txt": F.col("f_region_txt"),
            "city": F.col("f_city"),
            "attacktype1_txt": F.col("f_attacktype1_txt"),
            "weaptype1_txt": F.col("f_weaptype1_txt"),
            "nkill": nkill.try_cast("long"),
            "nwound": nwound.try_cast("long"),
            "success": success.try_cast("int"),
            "summary": F.col("f_summary"),
        }
    ).drop("_fields", "_well_formed", "_values", *texts.keys())


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that break a rule: ``(feed_id, received_at, raw_line, reason)``."""
    return parsed.filter(F.col("reason").isNotNull()).select("feed_id", "received_at", "raw_line", "reason")


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Parsed valid lines, all of them (repeats included)."""
    return parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS, "raw_line")


def first_delivery(valid: DataFrame, *more: str) -> DataFrame:
    """Drop repeats: of lines with equal raw text keep the one with the smallest feed_id.

    ``more`` columns that depend on the raw text alone are kept, too.

    The parsed fields are functions of the raw text, so grouping by the text
    and its fields groups by the text alone.  Only ``feed_id`` and
    ``received_at`` differ between copies; both aggregate into fixed-width
    buffers, so Spark runs a hash aggregate with a map-side partial step and a
    line delivered very many times is reduced before the shuffle.
    """
    fields = [c for c in PARSED_COLUMNS if c not in ("feed_id", "received_at")]
    return (
        valid.groupBy("raw_line", *fields, *more)
        .agg(F.min("feed_id").alias("feed_id"), F.min_by("received_at", "feed_id").alias("received_at"))
        .select(*PARSED_COLUMNS, *more)
    )


def ingest_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines once each, and the invalid lines with their reasons."""
    parsed = parse_feed_lines(feed)
    return first_delivery(valid_lines(parsed)), invalid_lines(parsed)
