"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed; the hashes of an offset range make a leaf, and each
level above joins ranges until one root stands for a file.  Replicas whose
roots agree are equal.  Where they differ, only the differing branches are
followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import fresh_dir

RANGE_BYTES = 1 << 18      # offsets under one leaf
FANOUT = 16
LEVELS = 4                 # joins above the leaves; the last one takes all that is left of a file


def _joined(place: str) -> Column:
    """One hash over (place, hash) pairs in order."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, "hash"))),
                                           lambda item: F.concat_ws(":", item[place], item["hash"])), ","), 256)


def hash_tree(records: DataFrame, file: str = "file", offset: str = "offset",
              record: str = "record") -> tuple[DataFrame, DataFrame]:
    """Hash every record and build the trees of all files.

    Returns the record hashes (file, offset, length, hash) and the nodes (file,
    level, node, hash), both written to the shared folder.  A null record counts
    as one of its own kind, a repeated row as two records.  Rows without a file
    or offset cannot be placed and are left out.
    """
    spark, folder = records.sparkSession, fresh_dir(records.sparkSession, "fixity")
    body = records[record].cast("binary")
    records.select(records[file].cast("string").alias("file"), records[offset].cast("long").alias("offset"),
                   F.length(body).cast("long").alias("length"),
                   F.coalesce(F.sha2(body, 256), F.lit("null")).alias("hash")
                   ).where("file IS NOT NULL AND offset IS NOT NULL").write.parquet(f"{folder}/records")
    hashes = spark.read.parquet(f"{folder}/records")
    nodes = hashes.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_joined("offset").alias("hash"))
    for level in range(LEVELS + 1):
        nodes.select("file", F.lit(level).alias("level"), "node", "hash").write.mode("append").parquet(f"{folder}/nodes")
        below = spark.read.parquet(f"{folder}/nodes").where(F.col("level") == level)
        parent = F.lit(0).cast("long") if level + 1 == LEVELS else F.floor(F.col("node") / FANOUT)
        nodes = below.groupBy("file", parent.alias("parent")).agg(_joined("node").alias("hash")).withColumnRenamed("parent", "node")
    return hashes, spark.read.parquet(f"{folder}/nodes")


def audit_replicas(original: DataFrame, replica: DataFrame, file: str = "file", offset: str = "offset",
                   record: str = "record") -> DataFrame:
    """Locate every record in which two replicas differ.

    Returns (file, offset, status, length, replica_length): ``changed`` records
    differ in content, ``missing`` ones are only in the original, ``extra`` ones
    only in the replica.  Equal or empty replicas give no rows.
    """
    (hashes, nodes), (other_hashes, other_nodes) = (
        hash_tree(records, file, offset, record) for records in (original, replica))

    def differing(level: int, branches: DataFrame | None) -> DataFrame:
        sides = []
        for side in (nodes, other_nodes):
            side = side.where(F.col("level") == level).select("file", "node", "hash")
            if branches is not None:
                parent = F.lit(0).cast("long") if level + 1 == LEVELS else F.floor(F.col("node") / FANOUT)
                side = side.withColumn("parent", parent).join(branches, ["file", "parent"], "left_semi").drop("parent")
            sides.append(side)
        left, right = sides
        return (left.join(right.withColumnRenamed("hash", "other"), ["file", "node"], "full_outer")
                .where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", F.col("node").alias("parent")))

    branches = None
    for level in range(LEVELS, -1, -1):
        branches = differing(level, branches).checkpoint()
    damaged = []
    for side in (hashes, other_hashes):
        near = side.withColumn("parent", F.floor(F.col("offset") / RANGE_BYTES)).join(branches, ["file", "parent"], "left_semi")
        damaged.append(near.groupBy("file", "offset").agg(
            F.max("length").alias("length"), F.concat_ws(",", F.sort_array(F.collect_list("hash"))).alias("hash")))
    left, right = damaged
    right = right.withColumnsRenamed({"length": "replica_length", "hash": "other"})
    status = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return (left.join(right, ["file", "offset"], "full_outer").where(~F.col("hash").eqNullSafe(F.col("other")))
            .select("file", "offset", status.alias("status"), "length", "replica_length"))
