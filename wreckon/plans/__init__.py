"""Batch jobs. Each takes an input and an output directory, and writes named outputs under it.

Jobs are idempotent: a rerun overwrites those outputs with the same content and changes nothing else.
"""
