"""PySpark order analytics jobs for a retail chain.

Every package with a ``jobs`` module provides two API levels: DataFrame-to-DataFrame
transformations, and jobs that take ``(spark, location)``, read the sources and return the result.
"""

__version__ = "0.1.0"
