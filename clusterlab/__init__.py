"""clusterlab: clustering and similarity-graph analytics for song catalogues on Spark.

Every operator takes and returns Spark DataFrames. Algorithms take column names and
parameters; only the jobs in :mod:`clusterlab.plans` know about the catalogue tables.
Only model-sized results (centroids, seeds, bucket bounds) ever reach the Spark driver.
"""

__version__ = "0.1.0"
