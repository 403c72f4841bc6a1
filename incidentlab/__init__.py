"""Spark-native cleaning, profiling and modelling of incident tables.

Every operator takes and returns a Spark ``DataFrame``; nothing collects the
input to one machine.  Sub-packages:

* ``functions`` - column expressions that read dirty text (numbers, dates,
  place names).
* ``sources`` - table, CSV and feed readers and writers.
* ``operators`` - cleaning, reports, distribution statistics, data quality,
  feature encoding, models and metrics.
* ``plans`` - ready-made jobs that read the standard tables from a folder
  and run one report, export or model each.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
