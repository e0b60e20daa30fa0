"""Structured Streaming jobs that incrementally maintain the batch jobs' tables.

Annual reports revise hours that are months old, so late data is always accepted and there are no
watermarks. Every sink is idempotent: a checkpointed stream can stop at any point and produces the
same final tables regardless of input order or micro-batch boundaries.
"""
