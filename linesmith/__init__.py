"""linesmith: word counts, anagram groups, distance rankings and mean-centering on Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` functions made of Spark's
built-in expressions, so Catalyst plans them and they scale across a cluster:

* ``linesmith.functions`` - column expressions (line cleaning, tokenizers,
  anagram signatures, CSV fields and numbers, distances, centering);
* ``linesmith.sources`` - readers for line tables and text files, CSV vector
  ingest, saved means and counts, and text sinks;
* ``linesmith.operators`` - the table-level operators (counting, grouping,
  ranking, centering, ordering, deduplication);
* ``linesmith.plans`` - complete reports over a folder of tables, and
  file-to-file jobs;
* ``linesmith.streaming`` - incremental versions that survive restarts.
"""

__version__ = "0.1.0"
