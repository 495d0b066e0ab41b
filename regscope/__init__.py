"""regscope: analytics over a configuration-module registry, built on Spark.

The package turns raw registry records (authors, modules, releases, validation
scores), public dependency files and release archives into typed tables, keeps
those tables current incrementally, and answers questions about the ecosystem:
who has the most impact, who has gone quiet, what depends on what, which
platform versions are supported and which code patterns occur across all
published modules.

Layout:
  sources/    readers with declared schemas, archive unpacking, table sinks
  functions/  column expressions (timestamps, ages, version ranges, names)
  operators/  DataFrame -> DataFrame transformations
  plans/      query entry points taking (spark, source_dir)
  streaming/  Structured Streaming maintenance of the incremental tables
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value when Spark sends Python
    code to executors, so tasks run even where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
