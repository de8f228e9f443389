"""Continuous versions of the reports, kept current as rows stream in.

Every stream keeps its exact state in Spark's state store (checkpointed,
so a restarted query resumes without losing or double-counting rows) and
writes, per micro-batch, the absolute values of the keys that batch
changed.  Outputs are keyed by batch id, so replaying a batch after a
failure rewrites the same files; readers take the newest value per key.
"""
