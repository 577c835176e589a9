"""tablewright: managed tables, loaders and stream tables on Spark.

The package is a thin, Spark-first layer: every operation takes and returns
DataFrames, Spark's catalog holds the tables, and Catalyst plans the queries.

Subpackages:

* ``tables``     -- table specifications, create/drop/describe/reattach, the
                    one write path, compaction and bucket statistics.
* ``sources``    -- loaders (rows, Parquet, CSV, delimited text, JDBC) and
                    CSV export.
* ``functions``  -- column expressions (strict integer parsing, delay bands,
                    fixed-width padding, message flattening).
* ``operators``  -- query building blocks (projections, filters, key lookups,
                    semi-joins, sorts, counts, summaries).
* ``streaming``  -- stream tables with converters, a repeatable start/stop
                    lifecycle, keyed merges and windowed counts.
* ``plans``      -- end-to-end jobs over a folder of input tables
                    (``python -m tablewright <module>.<job> <folder>``).
"""

__version__ = "0.1.0"
