"""Table upkeep: compaction, bucket statistics and stored-file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.fs import list_files
from tablewright.tables.catalog import switch_version, table_spec
from tablewright.tables.loads import switching
from tablewright.tables.writes import compact_pending, write_version

# Spark names bucketed files part-<task>-<job uuid>_<bucket, five digits>.c<n>...
BUCKET_IN_FILE_NAME = r"_([0-9]{5})[.]c[0-9]+[.]"


def compact(spark: SparkSession, name: str) -> int:
    """Rewrite a table's current version into one file per bucket.

    The current files are read by path (not through the bucketed scan, which
    would keep the small files' layout), repartitioned on the bucket keys and
    written as a new version; then the table is switched to it.  Readers
    still running keep the previous version, which stays in place.  Files
    that loads append meanwhile are carried over, and the switch waits for
    loads that are still running.  A compaction that dies leaves the table as it
    was.  A table that compacts itself gets its pending rows rewritten.  Returns
    the new version number.
    """
    spec = table_spec(spark, name)
    if spec.max_pending_rows:
        return compact_pending(spark, name).version
    if spec.slices:
        raise ValueError(f"{spec.name} is sliced: merges rewrite each touched slice as one "
                         "file per slice, so there is nothing to compact")
    old, folder = spec.location, spec.new_folder()
    location = f"{spec.root}/data/{folder}"
    reader = spark.read.schema(spark.table(spec.quoted).schema)
    taken = list_files(spark, old, ".parquet")
    current = reader.parquet(*taken) if taken else reader.parquet(old)
    write_version(spark, spec, current, location, one_file_per_bucket=True)

    def carry_over() -> None:
        while late := sorted(set(list_files(spark, old, ".parquet")) - set(taken)):
            write_version(spark, spec, reader.parquet(*late), location)
            taken.extend(late)

    carry_over()
    with switching(spark, spec):
        if table_spec(spark, name).location != old:
            raise RuntimeError(f"{spec.name} was rewritten by another job meanwhile; it stays as that job left it")
        carry_over()        # of the loads that ended last
        spec = switch_version(spark, spec, folder)
    return spec.version


def stored_files(spark: SparkSession, name: str) -> DataFrame:
    """One row per stored data file of a table: file_name, bucket and rows."""
    spec = table_spec(spark, name)
    df = spark.table(spec.quoted).select(F.col("_metadata.file_name").alias("file_name"))
    bucket = F.regexp_extract("file_name", BUCKET_IN_FILE_NAME, 1)
    return (df.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("bucket", F.when(bucket != "", bucket.cast("int"))))


def bucket_stats(spark: SparkSession, name: str) -> DataFrame:
    """Rows and distinct keys stored in each bucket of a bucketed table.

    The bucket of a row is read from the name of the file that stores it, so
    the figures describe the table as stored.  Every bucket appears, empty
    ones with zeros.  Distinct keys are counted with a two-level aggregate
    (first per bucket and key, then per bucket), so a hot key costs one row
    after the map-side combine, not one task's worth of rows.
    """
    spec = table_spec(spark, name)
    if not spec.bucket_columns:
        raise ValueError(f"{spec.name} has no bucket columns")
    keys = [F.col(f"`{k}`") for k in spec.bucket_columns]
    stored = spark.table(spec.quoted).select(
        F.regexp_extract(F.col("_metadata.file_name"), BUCKET_IN_FILE_NAME, 1).cast("int").alias("bucket"),
        F.struct(*keys).alias("key"))
    per_key = stored.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("rows"))
    per_bucket = per_key.groupBy("bucket").agg(
        F.sum("rows").alias("row_count"),
        # Distinct keys as SQL counts them: a key with a NULL part is not counted.
        F.count(F.when(~F.exists(F.array(*[F.col(f"key.`{k}`").isNull() for k in spec.bucket_columns]),
                                 lambda v: v), F.lit(1))).alias("keys"))
    all_buckets = spark.range(spec.buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(per_bucket, "bucket", "left")
            .select("bucket",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("key_count")))
