"""claimforge: multi-source claim consolidation and data-quality audits on Spark.

Several model providers answer the same catalog of fields about each company.
Their answers arrive as claim rows; this library validates them against the
field catalog, plans and applies repairs, picks one golden value per field,
pivots the golden record into wide rows, upserts it into keyed stores and audits
wide tables against numeric, date, URL and format rules.  Every job is a
DataFrame plan: work grows with the number of entities and runs on executors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_python_helpers_by_value() -> None:
    """Pickle this package's executor-side helpers by value.

    The few Python functions that run on executors (URL and model calls, name
    normalisation, pattern compilation) then work even where the package is not
    installed on the executors, as in notebooks or a plain ``spark-submit``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_python_helpers_by_value()
