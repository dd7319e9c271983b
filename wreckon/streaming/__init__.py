"""Structured Streaming jobs that read Parquet files from a landing folder.

Rows may arrive months late and must still be processed, so no job sets a watermark. Each job
checkpoints under its output folder and resumes after a restart without data loss or duplicates.
"""
