"""Layered lake jobs on Spark: raw CSV exports to bronze and silver Parquet.

* :mod:`lakelayers.sources` -- CSV discovery and typed reads, Parquet scans
  and writes, layer addressing, file-system helpers.
* :mod:`lakelayers.functions` -- the CSV type rules as Spark SQL expressions.
* :mod:`lakelayers.operators` -- column transforms, checks and previews.
* :mod:`lakelayers.plans` -- the jobs (raw to bronze, bronze to silver, the
  checked full refresh) and their command-line entry points.
* :mod:`lakelayers.streaming` -- continuous raw-to-bronze ingestion.
"""
