"""Loads survive failed tasks: retried attempts write each row exactly once."""

import os
import subprocess
import sys
import textwrap


def test_load_with_failing_first_attempts_lands_each_row_once(scratch):
    code = textwrap.dedent(f"""
        import tempfile
        from pyspark import TaskContext
        from pyspark.sql import SparkSession, functions as F, types as T
        from tablewright.tables import append, create_table, scan_table

        d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark = (SparkSession.builder.master("local[4,3]")  # up to 3 attempts per task
                 .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
                 .config("spark.checkpoint.dir", d + "/c").config("spark.sql.warehouse.dir", d + "/w")
                 .getOrCreate())
        spark.sparkContext.setLogLevel("OFF")

        @F.udf(T.IntegerType())
        def fail_first_attempt(v):
            # Simulates a lost executor: every task's first attempt dies mid-way.
            if TaskContext.get().attemptNumber() == 0 and v % 97 == 0:
                raise RuntimeError("task attempt lost")
            return v

        create_table(spark, "default.retried", "k INT, v INT", options={{"PARTITION_BY": "k", "BUCKETS": "4"}},
                     store="{scratch}")
        rows = spark.range(5000).select((F.col("id") % 11).cast("int").alias("k"),
                                        fail_first_attempt(F.col("id").cast("int")).alias("v"))
        append(spark, rows, "default.retried")
        got = scan_table(spark, "default.retried")
        print("RESULT", got.count(), got.select("v").distinct().count())
    """)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600,
                         env={**os.environ, "PYTHONPATH": root})
    line = [x for x in out.stdout.splitlines() if x.startswith("RESULT")]
    assert line == ["RESULT 5000 5000"], out.stderr[-3000:]
