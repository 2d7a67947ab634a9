"""marquee: ratings analytics and item-based recommendation on Spark.

Every job is a function from DataFrames (or table folders) to DataFrames, so
Catalyst plans the whole computation and the same code runs on a laptop or on
a cluster.  Sub-packages:

* ``sources``   - declared schemas, table readers, rating validation, zip/CSV ingest
* ``functions`` - column expressions shared by the jobs (year, genres, rank keys)
* ``operators`` - reusable DataFrame operators (top-k, quantiles, pair products)
* ``plans``     - the analytics, model, recommendation and evaluation jobs
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
