"""Continuous jobs on Structured Streaming.

Every job reads a source as a stream, keeps its state in Spark's state store
(or in tables written per micro-batch, keyed by batch id so a replayed batch
rewrites the same files) and writes through a checkpointed sink, so a restart
after a stop neither loses nor repeats output.  Stored tables can be replayed
through the file source; a Kafka topic plugs in through ``source_format``.
"""
