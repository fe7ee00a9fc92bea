"""cinesketch: rating analytics, set similarity, recommendation and clustering on Spark.

Every operator is a DataFrame-to-DataFrame function; jobs in ``cinesketch.plans`` read
the rating-service tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
