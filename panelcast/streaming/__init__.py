"""Streaming jobs. Each takes ``(spark, data_dir, settings=None)``, like the batch jobs.

A job ingests the files that have arrived since its last run with the same output folder, updates
its stored table in micro-batches, and returns that table. Late data is always accepted, so there
are no watermarks. Every update is idempotent, so replaying a batch after a restart has no effect.
"""
