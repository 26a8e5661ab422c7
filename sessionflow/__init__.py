"""sessionflow: session-based recommendation data work as Spark DataFrame jobs.

Layers:

* ``sources``    declared schemas, table readers and writers;
* ``functions``  column expressions (array padding, text normalisation, ranking metrics);
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, windows, pair graph, rankers);
* ``plans``      end-to-end jobs over a folder of tables, one function per job;
* ``streaming``  Structured Streaming versions of the ingest and counting jobs.
"""

from sessionflow.session import get_session, checkpoint_dir

__all__ = ["get_session", "checkpoint_dir"]
