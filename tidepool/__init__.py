"""tidepool: product analytics for a free-to-play game, written as Spark jobs.

The library turns raw client events, installs, spend, store and ad-network
reports into acquisition-cohort reports, onboarding funnels, KPIs, fraud
scorecards, threshold alerts, data-quality checks, configuration audits,
privacy-request ledgers and document retrieval tables.

Layout:

* ``sources``   - readers and parsers for raw inputs, and table sinks.
* ``functions`` - reusable column expressions and ordered-sequence helpers.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``     - named jobs that read the tables and compose operators.
* ``streaming`` - Structured Streaming twins of the batch jobs.
"""

__all__ = ["session"]


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value inside Python tasks.

    Pandas functions defined here then run on executors that do not have the
    package installed (no ``--py-files`` needed).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
