"""Table specifications survive their JSON form; bucket counts follow input size."""

from tablewright.plans.common import buckets_for
from tablewright.tables.spec import Column, TableSpec


def test_spec_json_round_trip():
    spec = TableSpec(database="app", table="t", columns=[Column("k", "int", False), Column("v", "varchar(20)")],
                     kind="column", bucket_columns=["k"], buckets=7, max_rows_per_file=100,
                     slice_locations={"3": "/x/__slice=3"}, options={"PERSISTENT": "async"}, root="/s/app.db/t")
    back = TableSpec.from_json(spec.to_json())
    assert back == spec
    ddl = back.create_ddl()
    assert "CLUSTERED BY (`k`) INTO 7 BUCKETS" in ddl and "`k` int NOT NULL" in ddl
    assert "'maxRecordsPerFile' '100'" in ddl and "'tablewright.option.persistent' = 'async'" in ddl


def test_bucket_count_follows_input_size(spark, scratch):
    spark.range(50_000).selectExpr("id", "uuid() AS u").write.parquet(scratch)
    df = spark.read.parquet(scratch)
    assert buckets_for(df) == 8
    small = buckets_for(df, bytes_per_bucket=100_000)
    assert small > 8 and small & (small - 1) == 0
    assert buckets_for(df, bytes_per_bucket=1, maximum=64) == 64
