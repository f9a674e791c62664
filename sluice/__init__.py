"""sluice: move raw draw files through a message topic into catalog tables, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators plus thin readers
and writers at the edges:

* ``sluice.functions`` - column expressions: field splitting, lenient number
  parsing, date rewriting, the Avro binary codec of the draw record.
* ``sluice.operators`` - scans over landed lines, the header filter, per-file
  row numbering, record normalisation and quarantine, reports.
* ``sluice.sources`` - landed text files read as numbered lines, message topics
  (Kafka or a Parquet-backed topic folder) and catalog tables.
* ``sluice.streaming`` - checkpointed, retry-safe streaming ingest.
* ``sluice.plans`` - the two ingest jobs and the runnable queries built on them;
  ``python -m sluice.cli`` runs one of those queries.
"""

__version__ = "0.1.0"
