"""postflow: incremental ETL and activity analytics over a stream of social posts.

Every operator is a function from Spark DataFrames to a DataFrame, so it runs the
same on one slice or on months of data; reads and writes stay at the edges
(``postflow.sources``) and end-to-end jobs live in ``postflow.plans`` and
``postflow.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
