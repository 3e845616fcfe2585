"""cohortlens: cohort studies on coded, dated event records, built on Spark.

The library turns raw record extracts (hospital diagnoses, primary-care events,
emergency attendances, death registrations, demographics) plus a code list into
study and control cohorts, risk-factor flags, outcomes and follow-up times, and
then computes descriptive tables, survival curves, log-rank tests, Cox and
logistic models, regression trees and ROC curves.

Heavy work is always a distributed Spark job (filters, joins, aggregations,
windows).  Only small summaries -- one row per distinct follow-up time, per
covariate pattern or per tree node -- are finished on the Spark driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value into Python tasks.

    Per-partition numpy code (model sums, curve smoothing) then runs on
    executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
