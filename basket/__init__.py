"""basket: Spark-native analytics for marketplace purchase data.

The package loads a daily JSON purchase feed into a partitioned fact table
(checking every record against the table's business rules and keeping
rejects with their reasons), and runs the dashboard analyses over that
table: ABC/XYZ product classification, RFM client scoring, cohort activity
and cohort revenue.  Every analysis is a plain ``DataFrame -> DataFrame``
function, so Catalyst plans it and it runs unchanged from a laptop to a
large cluster.

Layout:

* ``basket.functions`` - column expressions (periods, exact money, parsing).
* ``basket.operators`` - the analyses and feed-processing operators.
* ``basket.sources``   - table readers and writers (fact table, quarantine,
  audit, clustered layout, JDBC export).
* ``basket.plans``     - jobs: backfill and daily loads, preset runs,
  dashboard refresh, and the standard reports over a folder of tables.
* ``basket.streaming`` - the incremental (Structured Streaming) load.
"""

__version__ = "0.1.0"
