"""Structured Streaming versions of the line and export jobs.

Sources are folders of Parquet files that grow as lines are loaded or export
files are delivered. Every query keeps its progress in a checkpoint folder,
so a stopped query restarts where it left off and each input file is
processed in exactly one micro-batch. Results are written either by the file
sink (append-only outputs, exactly once through its own log) or by
``foreachBatch`` into a batch log whose partition is named by the batch id and
overwritten on a retry, so a replayed batch leaves the same rows. Readers of a
batch log take the latest row per key.
"""
