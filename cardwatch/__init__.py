"""cardwatch: find unusual payment-card transactions with Spark.

The package implements a streaming card-fraud detector as DataFrame jobs that
run the same way over stored tables and over Structured Streaming sources:

* ``sources``   read transaction tables, raw topic messages and pane summaries;
                turn JSON payloads into typed transactions.
* ``functions`` column expressions: 32-bit amounts, normal band, scores,
                alert text and replay-safe ids.
* ``operators`` order-aware building blocks: ordered run summaries
                (tick -> pane -> sliding window), trailing and running
                statistics that split hot cards across tasks, sketches.
* ``plans``     the detectors and the reports built on them.
* ``streaming`` the continuous jobs.
* ``sinks``     alert publishing and table writers.
"""

__all__ = ["config"]
