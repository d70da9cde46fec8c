"""Profiling, trend fitting and forecasting of yearly observations on Spark.

Subpackages:

* ``functions``: column expressions (lenient parsing, polynomial algebra);
* ``sources``: readers, sinks, checkpoints, release ingest, current-value table;
* ``operators``: DataFrame-to-DataFrame building blocks;
* ``plans``: named queries over a data folder and the end-to-end jobs;
* ``streaming``: Structured Streaming jobs over landing release files.
"""
