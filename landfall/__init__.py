"""landfall: incremental file ingestion and layered table pipelines on Apache Spark.

The package loads CSV and JSON files into Parquet tables as they land, finding them by
directory listing or from a notification feed. It infers and stores schemas, applies
one of four schema-drift policies, rescues values that do not fit, and commits each
micro-batch so that a restart never loses or repeats rows. It also runs a bronze,
silver and gold workflow over HTTP extracts.

Sub-packages:

- ``sources``: batch and streaming readers (file manifests, CSV, JSON, tables, HTTP).
- ``functions``: column expressions (paths, globs, typing, rescue, JSON binding).
- ``operators``: schema store, drift policy, admission control, table commits, reports.
- ``streaming``: the ingest stream, triggers, notification feeds and backfill.
- ``plans``: the multi-stage jobs (workflow layers, all-sources ingest).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
