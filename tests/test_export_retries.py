"""A failed task attempt of a workbook export publishes no partial or duplicate file."""

import glob
import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent('''
    import glob, os, sys
    sys.path.insert(0, sys.argv[2])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    from referlens.sources.workbook_files import write_workbooks, read_workbook_cells
    from referlens.sources import workbook_cells

    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(sys.argv[1] + "/ck")

    @F.udf(T.LongType())
    def fail_first_attempt(i):
        ctx = TaskContext.get()
        if ctx.partitionId() == 0 and ctx.attemptNumber() == 0 and i == 30:
            raise RuntimeError("lost executor")  # made-up failure for the test
        return i

    df = spark.range(0, 80, numPartitions=2).select(fail_first_attempt("id").alias("id"))
    write_workbooks(df, sys.argv[1] + "/out", max_rows=25)
    counts = workbook_cells.workbook_row_counts(workbook_cells.decode_cells(read_workbook_cells(spark, sys.argv[1] + "/out")))
    print("ROWS", sum(r["data_rows"] for r in counts.collect()))
    ids = read_workbook_cells(spark, sys.argv[1] + "/out").filter("row_num > 1").select("value").collect()
    print("DISTINCT", len({r[0] for r in ids}), len(ids))
''')


def test_retried_attempt_leaves_one_copy():
    work = tempfile.mkdtemp(prefix="referlens-retry-")
    script = os.path.join(work, "job.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, script, work, repo], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROWS 80" in out.stdout
    assert "DISTINCT 80 80" in out.stdout
    files = glob.glob(os.path.join(work, "out", "*.xlsx"))
    assert len(files) == 4  # 40 rows per partition, 25 per workbook
    assert not glob.glob(os.path.join(work, "out", "_staging*"))
