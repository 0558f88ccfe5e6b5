"""NumPy kernels run inside grouped Spark stages, one series (or pool) per call.

Each kernel works on the rows of one household or pool, already gathered by
Spark's shuffle; the number of rows is bounded by the days in the series.
"""
