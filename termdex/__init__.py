"""termdex: corpus term statistics on Spark.

Reads documents from tables or text files, cuts them into words with
Unicode-aware rules, counts each word per document (term frequency), counts
the documents holding each word (document frequency) and scores every
(document, word) pair by ``counts / df``.  A corpus-wide pseudo-document named
``global`` scores each word by its mean count among the documents holding it.
The index (counts, frequencies, scores and tag clouds) is kept in Parquet or in
a relational database and can be maintained incrementally as documents arrive
or are removed, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's Python functions (pandas helpers) to executors by value.

    Executors then need only PySpark, pandas and NumPy, not an installed copy
    of this package.  A deployment that installs the package everywhere loses
    nothing.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
