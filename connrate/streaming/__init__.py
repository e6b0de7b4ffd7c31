"""Streaming jobs. Each run processes the files that arrived since the previous run, then stops.

Rerun a job with the same ``output_dir`` to resume it; each run returns the full output table.
Rows may arrive weeks late and must not be dropped, so a watermark cannot bound the state store.
State is kept in partitioned tables instead, and each micro-batch reads only affected partitions.
"""
