"""Pack large numbers of small JSON measurement files into indexed gzip bundles with Spark.

``baleyard.plans`` and ``baleyard.streaming`` contain the jobs. ``baleyard.operators`` contains the
DataFrame transformations they are built from.
"""

__version__ = "0.1.0"
