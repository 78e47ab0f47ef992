"""tallyline: counting and classifying records in tables and streams on Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks plus the
jobs assembled from them:

* ``sources``   reading message exports, landed text lines and dataset files;
* ``functions`` column expressions shared by the jobs (tokenizers, decoding,
  seeded draws, display formats);
* ``operators`` word counting, batch and running totals, windows, dataset
  parsing, perceptron scoring and training, data generation and sketches;
* ``streaming`` Structured Streaming forms of the counting and scoring jobs,
  with checkpoints, idempotent per-batch sinks and drain-then-stop runs;
* ``sinks``     text and table writers;
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
