"""Inputs and outputs: declared schemas, validated readers, ingest with quarantine, CSV reports
and the shared work folder."""
