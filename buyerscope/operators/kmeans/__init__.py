"""Distributed K-Means over all customers, batching multiple runs into each pass over the data.

MLlib's ``KMeans`` supports neither restarts nor custom initial centres, and its results depend on
partitioning. A sweep of five cluster counts with twenty restarts would also need a hundred separate
fits. This implementation updates all unfinished runs in one Spark job per iteration.
"""
