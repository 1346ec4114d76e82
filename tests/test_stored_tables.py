"""Stored tables follow their input files, and columns that no schema names pass through."""

import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from referlens.schema import EXPORT_SCHEMA
from referlens.session import derived_table
from referlens.sources import incremental
from referlens.sources.exports import read_exports
from referlens.streaming import landing


def test_stored_table_is_built_once_for_each_state_of_its_files(spark, out_dir):
    os.makedirs(f"{out_dir}/in/deep")
    path = f"{out_dir}/in/deep/file"
    built = []

    def build():
        built.append(open(path).read())
        return spark.range(0).select(F.lit(built[-1]).alias("text"), "id").union(spark.createDataFrame([(built[-1], 1)]))

    for text, times in (("a", 1), ("a", 1), ("b", 2)):
        if not built or text != built[-1]:
            with open(path, "w") as out:
                out.write(text)
            os.utime(path, (1_000_000 + times, 1_000_000 + times))
        assert [tuple(r) for r in derived_table(spark, "letters", f"{out_dir}/in", build).collect()] == [(text, 1)]
        assert len(built) == times
    empty = derived_table(spark, "nothing", f"{out_dir}/in", lambda: spark.range(0).withColumn("day", F.current_date()), ["day"])
    assert derived_table(spark, "nothing", f"{out_dir}/in", pytest.fail).columns == empty.columns == ["id", "day"]


def test_landed_rows_take_little_more_space_than_their_exports(spark, out_dir):
    """Streams land every row anew, so its packing decides how much they write."""
    given = {"referral_id": F.col("id"), "source_file": F.lit("a.xlsx"), "created_referido": F.lit("2023-01-02"),
             "notas": F.concat_ws(" ", *[F.element_at(F.array(*map(F.lit, ("llamar", "cliente", "pendiente", "sin respuesta"))), F.pmod(F.hash("id", F.lit(i)), F.lit(4)) + 1) for i in range(12)])}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXPORT_SCHEMA]
    spark.range(0, 20_000, 1, 1).select(*columns).write.parquet(f"{out_dir}/in", compression="zstd")
    landing.start_export_landing(spark, f"{out_dir}/in", f"{out_dir}/landed", f"{out_dir}/rejected", f"{out_dir}/checkpoint")
    assert landing.read_landed(spark, f"{out_dir}/landed").count() == 20_000
    exported, landed = (sum(os.path.getsize(f) for f in glob(f"{out_dir}/{d}/*.parquet")) for d in ("in", "landed/batch=0"))
    assert landed < 1.1 * exported


def test_unknown_columns_pass_through(spark, out_dir):
    row = {"referral_id": 1, "source_file": "a.xlsx", "created_referido": "2023-01-02"}
    export = spark.createDataFrame([tuple(row.get(c) for c in EXPORT_SCHEMA.names)], EXPORT_SCHEMA)
    export.withColumn("canal", F.lit(" n/a ")).withColumn("puntos", F.lit(7)).write.parquet(f"{out_dir}/in")
    landing.start_export_landing(spark, f"{out_dir}/in", f"{out_dir}/landed", f"{out_dir}/rejected", f"{out_dir}/checkpoint")
    incremental.land_new_exports(spark, read_exports(spark, f"{out_dir}/in"), f"{out_dir}/table")
    for landed in (landing.read_landed(spark, f"{out_dir}/landed"), incremental.read_landed_table(spark, f"{out_dir}/table")):
        assert landed.columns[-2:] == ["canal", "puntos"]
        assert landed.select("referral_id", "puntos").first() == (1, 7)
