"""Spark-native batch analytics for colour histograms, relational joins,
graph labelling, shortest paths and centroid clustering.

Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so Catalyst plans the work and it scales
with the cluster.  Sub-packages:

* ``sources``   - text, adjacency and catalog-table readers, writers, generators
* ``functions`` - column expressions for parsing and formatting fields
* ``operators`` - histogram, relational, graph and clustering operators
* ``plans``     - end-to-end jobs that read tables or files and write results
* ``streaming`` - incremental (Structured Streaming) versions of the jobs
* ``config``    - the shared checkpoint folder and recommended cluster settings

``python -m tessera --help`` lists the file-to-file jobs runnable from the
command line.
"""

__version__ = "0.1.0"
