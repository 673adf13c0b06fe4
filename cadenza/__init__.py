"""cadenza: distributed analytics for catalogues of items with numeric features, tags and dates.

The library cleans raw catalogue tables, reduces features with PCA and SVD, clusters items,
tracks how the typical item of each period drifts and how far each item lies from it, mines
frequent tag sets and association rules, and estimates interrupted time-series effects for
many series at once. Every operator takes and returns Spark DataFrames; only model-sized
values (d x d matrices, cluster centres) ever reach the Spark driver.
"""

__version__ = "0.1.0"
