"""Live tables over JDBC database tables.

A live table re-reads the database on every scan, so rows inserted into the
database after the declaration are visible without declaring again.
Credentials are passed as connection properties of a temporary view and are
never written into the catalog's table properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def declare_jdbc_table(spark: SparkSession, name: str, url: str, dbtable: str,
                       driver: str | None = None, user: str | None = None, password: str | None = None,
                       partition_column: str | None = None, lower_bound: int | None = None,
                       upper_bound: int | None = None, num_partitions: int | None = None) -> str:
    """Declare ``name`` as a live view of a database table; returns the name.

    With a numeric ``partition_column`` and bounds the table is read by
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    if driver:
        reader = reader.option("driver", driver)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    reader.load().createOrReplaceTempView(name)
    return name


def write_jdbc(df: DataFrame, url: str, dbtable: str, driver: str | None = None,
               mode: str = "append", batch_size: int = 1000,
               create_column_types: str | None = None) -> None:
    """Insert rows into a database table, one connection per task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", dbtable) \
        .option("batchsize", str(batch_size))
    if driver:
        writer = writer.option("driver", driver)
    if create_column_types:
        writer = writer.option("createTableColumnTypes", create_column_types)
    writer.mode(mode).save()
