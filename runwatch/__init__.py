"""runwatch: fleet telemetry monitoring as Spark DataFrame and Structured Streaming jobs.

The library lands raw JSON readings, quarantines unusable records, finds each vehicle's
unbroken runs of one usage mode, applies duration, text and user rules to them, and keeps
running summaries, throttled alerts and dashboard queries current.

Layout:

- ``sources``    readers for the landing, state and rule tables, the API poll replay and topics
- ``functions``  column expressions: strict JSON checks, payload fields, reading times, text rules
- ``operators``  DataFrame -> DataFrame building blocks: the skew-safe sequence scan, runs, rules
- ``plans``      whole jobs: detection runs, summary upkeep, alerts, dashboards and reports
- ``streaming``  Structured Streaming forms of landing, detection and cross-batch runs
- ``jobs``       one function per named query, taking ``(spark, root)`` where ``root`` holds the tables
"""

import sys

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when they travel to Python workers.

    Pandas functions and user rules defined in the package then run on executors even where the
    package is not installed; only pandas, pyarrow and pyspark are needed there.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
