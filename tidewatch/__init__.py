"""tidewatch: classification and anomaly detection on large numeric tables with PySpark.

The library turns raw exports (network flows, clinical records, digit images,
flow traces) into clean numeric tables, fits logistic classifiers with MLlib,
scores rows with autoencoders and a 1-D convolutional network, trains
autoencoders on a whole table, per client or by federated averaging, and flags
anomalies by reconstruction error.  Every operator takes and returns Spark
DataFrames; the driver only ever holds model weights and summary statistics.

Layout:

- ``functions``: column expressions (text parsing, cleaning, array math).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``sources``: readers and writers for CSV exports and saved model tables.
- ``plans``: end-to-end jobs over the project's tables, one function per job.
- ``streaming``: Structured Streaming versions of scoring and ingestion.
"""

__version__ = "0.1.0"


def ship_code() -> None:
    """Let Spark ship this package's functions to Python workers by value.

    UDFs and grouped maps defined here then run on executors that do not have
    the package installed (for example when the driver was started from
    another folder); an installed copy is simply not needed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
