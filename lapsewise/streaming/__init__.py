"""Structured Streaming jobs that ingest Parquet files from landing directories.

No job sets a watermark, because late data is never dropped: every result matches its batch
equivalent, regardless of arrival order and batch size. Each job stores its checkpoint in its output
directory and resumes from it without losing or duplicating rows.
"""
