"""vitrine: creator-commerce analytics on Spark.

Daily snapshots of watched channels, their videos and keyword search hits are
staged, turned into per-video signals, and rolled up into creator rankings,
topic demand and trends, brand visibility and data-quality reports. Every
operator is a function from DataFrames to a DataFrame built from Spark's own
functions, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
