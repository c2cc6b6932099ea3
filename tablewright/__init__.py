"""tablewright: Spark-native analytics jobs for a web shop, a product catalogue,
a movie-rating warehouse, a statistics file, a game store and camera/image feeds.

Every job is a plain function over DataFrames; the ``plans`` subpackages bind the
functions to Parquet inputs found in a folder, and ``streaming`` runs the camera
feed through Structured Streaming.
"""

__all__ = ["session"]
