"""spark_marts: reporting tables for a youth-coding nonprofit's warehouse, built on Spark.

The library turns raw operational tables (editor heartbeats, program claims and
logged time, a banking platform's orgs and ledger, a mailing-list export, a
document store and a shop) into reporting tables. Every operator is a function
from DataFrames to a DataFrame, planned by Catalyst; jobs that need a place to
write take it from the session (``spark.checkpoint.dir``) or from an argument.

Sub-packages:

* ``functions``  - column expressions (emails, epochs, calendars, hashes, text)
* ``operators``  - reusable relational building blocks (windows, joins, sync)
* ``sources``    - table loading and sinks (upserts, snapshots, exports)
* ``plans``      - the reporting jobs, composed from the operators
* ``streaming``  - Structured Streaming twins of the batch jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
