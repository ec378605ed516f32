"""kestrel: batch analytics on Spark DataFrames.

Word counting over text lines, k-means from given centroids over point and
score sheets, retail reports over raw transaction CSV lines, and size,
inventory and retention queries over a file namespace.  Every operator is a
DataFrame -> DataFrame function built from Spark's own expressions, so Catalyst
plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
