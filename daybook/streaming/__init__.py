"""Structured Streaming versions of the daily jobs.

Every job reads a streaming DataFrame (file, Kafka or any other source) and
writes through ``foreachBatch``.  Each micro-batch writes its partial
aggregates into a partition named by its batch id, with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it;
the result rows of the days (or hours) a batch touched are then recomputed
from all partials of those days.  Late lines count in their own day however
late they arrive, and results do not depend on how the stream is cut.
"""
