"""Keyed event-record processing on Spark.

The library turns a message log (topic, partition, offset, send time, arrival
time, key, JSON value, headers) into the results of the usual stream jobs:
windowed counts with lateness and suppression, error routing with dead
letters, key-value stores, and micro-batch clustering.  Every operator is a
``DataFrame -> DataFrame`` function; the named jobs in :mod:`tallystream.plans`
read Parquet tables from a folder and return their result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
