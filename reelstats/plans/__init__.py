"""Whole jobs and reports: each reads its inputs from paths and returns a DataFrame.

- ``reports``: statistics and quality reports over the typed tables.
- ``ingest``: raw line tables to typed tables, quarantine and lineage reports.
- ``batch_job``: the two-output versioned job, dry run and version discovery.
- ``audit``: checks of written Parquet outputs.
- ``incremental``: the job run file by file as rating files arrive.
"""
