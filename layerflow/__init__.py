"""layerflow: a metadata-driven file ingestion engine on Spark.

A JSON control file describes data flows. Each flow lands CSV, JSON-lines or
Parquet files into a ``raw`` table and promotes them to an ``intg`` table; both
are Parquet datasets published as external catalog tables. Optional stages add
partitioned output, quality rules with quarantine, change-data capture and
incremental file ingest.

Sub-packages:

* ``functions``  column-expression helpers (paths, lists, change parsing)
* ``sources``    control file, landing listing and file readers
* ``sinks``      overwrite writes and catalog publication
* ``plans``      control compilation, onboarding and the table refresh
* ``operators``  quality, CDC, profiling and landing-zone reports
* ``streaming``  incremental file ingest and streaming change application
"""

__version__ = "0.1.0"
