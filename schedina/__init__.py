"""schedina: promotion eligibility and reporting for sports-betting tickets on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (schemas, readers, ingest, CSV),
``operators`` (de-duplication, per-ticket measures, rules, selection), ``plans`` (campaigns and
jobs) and ``streaming`` (Structured Streaming jobs).
"""
