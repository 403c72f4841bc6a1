"""Build one lasting incident table from CSV extracts as they are delivered."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions.parsing import parse_decimal, parse_int, trimmed
from incidentlab.sources.batches import BatchStore
from incidentlab.sources.csv import RECORDS_SCHEMA
from incidentlab.sources.csv_records import read_records

# Counts and flags are delivered as text and kept as numbers.
_NUMBERS = {"nkill": "double", "nwound": "double", "property": "int", "suicide": "int", "success": "int"}
COLUMNS = {name: _NUMBERS.get(name, kind) for name, kind in (c.split() for c in RECORDS_SCHEMA.split(", "))}
SCHEMAS = {
    "incidents": ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()),
    "unfit_lines": "file string, record string",
}


def _typed(name: str, kind: str) -> Column:
    if kind == "double":
        return parse_decimal(name)
    if kind == "int":
        return parse_int(name)
    text = F.nullif(trimmed(name), F.lit(""))
    return text if kind == "string" else text.try_cast(kind)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below ``folder``; a file that is delivered anew under its old name counts as new."""
    found = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.csv").load(folder)
    entry = F.concat_ws(" ", F.unix_micros("modificationTime"), "length", "path")
    return found.select("path", F.col("_metadata.file_path").alias("uri"), entry.alias("entry"))


def any_counted(counts: Observation, name: str) -> bool:
    """False if the count ``name`` is zero.

    Spark loses the counts of a step that it leaves out of its final plan because no row came
    of it.  Then nothing is known, and the answer is True.
    """
    try:
        return counts.get[name] > 0
    except Py4JJavaError:
        return True


def load_extracts(spark: SparkSession, extracts: str, target: str) -> DataFrame:
    """Add the incidents of all CSV files below ``extracts`` that ``target`` does not hold yet.

    Files have a header and the columns of the incident records in their order.  Large files
    are read by many tasks.  The table has one row per ``eventid``: repeats are copies, within a
    file, between files and between runs, so the order of loading makes no difference.  Counts
    and flags become numbers, unreadable values NULL; text loses outer white space, and empty text
    is NULL.  Records with too few or too many fields or without a numeric ``eventid`` go to
    ``unfit_lines`` with the name of their file, see :func:`unfit_lines`.  Returns the whole table.
    """
    store = BatchStore(spark, target, SCHEMAS)
    # One row per file, as many as Spark lists itself to read them.
    new = _files(spark, extracts).join(store.log(), "entry", "left_anti").collect()
    if not new:
        return store.read("incidents")
    records = read_records(spark, [re.sub(r"([\\\[\]{}*?])", r"\\\1", r.path) for r in new])
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_unfit"}
    schema = ", ".join(f"{name} string" for name in (*COLUMNS, "_unfit"))
    parsed = records.select("file", "record", F.from_csv(F.rtrim("record", F.lit("\r")), schema, options).alias("fields"))
    fits = F.col("_unfit").isNull() & _typed("eventid", "long").isNotNull()
    # Counted while the incidents are written: the files are read again only if there are unfit records to fetch.
    # Filters stay behind the count, so each record is parsed once and not again for every condition.
    counts = Observation()
    parsed = parsed.select("file", "record", "fields.*").observe(counts, F.count_if(~fits).alias("unfit"))
    incidents = parsed.where(fits).select(*[_typed(name, kind).alias(name) for name, kind in COLUMNS.items()])
    names = spark.createDataFrame([(r.uri, r.path) for r in new], "uri string, path string")
    unfit = parsed.where(~fits).join(names, F.col("file") == F.xxhash64("uri")).select(F.col("path").alias("file"), "record")
    store.append(
        {
            "incidents": incidents.dropDuplicates(["eventid"]).join(store.read("incidents").select("eventid"), "eventid", "left_anti"),
            "unfit_lines": lambda: unfit if any_counted(counts, "unfit") else unfit.limit(0),
        },
        spark.createDataFrame([(r.entry,) for r in new], "entry string"),
    )
    return store.read("incidents")


def unfit_lines(spark: SparkSession, target: str) -> DataFrame:
    """Records that no run could load: ``file, record``."""
    return BatchStore(spark, target, SCHEMAS).read("unfit_lines")
