"""reelstat: ratings analytics and recommendation on Apache Spark.

The library is a set of plain functions that take and return Spark
DataFrames.  Sub-packages:

* ``sources``   - typed readers for the ratings tables, export-line parsers,
                  staging, tables by day.
* ``functions`` - column expressions shared by the operators (half-star
                  rounding, release year, genre pieces, hash splits, dot).
* ``operators`` - the analytics, search, split, scoring, ranking and model
                  operators.
* ``plans``     - end-to-end jobs that read a folder of tables, run a chain
                  of operators and write their results.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
