import datetime as dt
import io
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from referlens.functions.cleaning import number_text
from referlens.operators import latest
from referlens.operators.typing import parse_dates
from referlens.plans import referral_jobs as jobs
from referlens.schema import EXPORT_SCHEMA, LANDED_SCHEMA
from referlens.session import mounted_path, publish
from referlens.sources import exports, workbook_cells, workbook_files
from referlens.sources.xlsx_format import SheetWriter
from referlens.streaming import aggregates, landing, lateness

TIME = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def export_row(i, created, file="a.xlsx", **more):
    row = {"referral_id": i, "source_file": file, "exported_at": TIME, "created_referido": created,
           "nombre_del_cliente_referidor": "Ana", "phone_referido": 3001234567.0} | more
    return tuple(row.get(c) for c in EXPORT_SCHEMA.fieldNames())


@pytest.fixture()
def folder_of(spark, out_dir):
    """Writes export rows as a folder of tables, with an extra column if asked."""

    def write(rows, extra=None):
        df = spark.createDataFrame(rows, EXPORT_SCHEMA)
        if extra:
            df = df.withColumn(extra, F.concat(F.lit("x"), F.col("referral_id")))
        df.write.parquet(f"{out_dir}/referral_rows.parquet")
        return out_dir

    return write


def test_numbers_are_written_out(spark):
    cases = {1e20: "1" + "0" * 20, 1.25e-19: "0." + "0" * 18 + "125", 3001234567.0: "3001234567", 2.5: "2.5", -0.001: "-0.001",
             0.0: "0", -120.0: "-120", 1.5e300: "15" + "0" * 299, 123456789.125: "123456789.125", float("inf"): "Infinity"}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select("x", number_text(F.col("x"))).collect()
    assert {r[0]: r[1] for r in rows} == cases
    assert spark.createDataFrame([(float("nan"),), (None,)], "x double").select(number_text(F.col("x"))).collect() == [(None,), (None,)]


def test_long_fractions_are_cut_to_microseconds(spark, folder_of):
    tables = folder_of([export_row(1, "2023-03-01 10:30:00.123456789012")])
    assert jobs.landed_rows(spark, tables).first()["created_at"] == dt.datetime(2023, 3, 1, 10, 30, 0, 123456)


def test_malformed_dates_are_not_silently_dropped(spark):
    df = spark.createDataFrame([("01/03/2023", None)], "created_at string, installed_at string")
    with pytest.raises(Exception, match="malformed date in created_at: 01/03/2023"):
        parse_dates(df).collect()


def test_all_exports_rejected(spark, folder_of):
    tables = folder_of([export_row(1, "01/03/2023"), export_row(2, "2023-01-01")])
    for _ in range(2):  # without and with the stored table
        assert jobs.landed_rows(spark, tables).count() == 0
        assert tuple(jobs.date_bounds(spark, tables).first()) == (None, None)
        assert tuple(jobs.resolve_window(spark, tables).first()) == (None, None)
        assert jobs.land_referrals(spark, tables).count() == 0
    assert jobs.export_workbooks(spark, tables).count() == 0
    assert [tuple(r)[1:] for r in jobs.export_round_trip_by_file(spark, tables).collect()] == [(0, 0)]


def test_unknown_columns_reach_the_detail_and_the_export(spark, folder_of):
    tables = folder_of([export_row(1, "2023-03-01"), export_row(2, "2023-04-01")], extra="canal")
    jobs.land_referrals(spark, tables)
    assert sorted(r["canal"] for r in jobs.referral_detail(spark, tables).collect()) == ["x1", "x2"]
    assert sorted(r["canal"] for r in jobs.export_workbooks(spark, tables).collect()) == ["x1", "x2"]


def test_only_finished_batches_are_visible_to_streams(spark, out_dir):
    rows = spark.createDataFrame([(i, "a.xlsx", TIME, dt.datetime(2023, 3, 1), *[None] * 6, "Ana", None, None, None) for i in range(3)],
                                 LANDED_SCHEMA)
    landed = f"{out_dir}/landed"
    # What a stop during the write leaves behind.
    rows.write.parquet(f"{landed}/_writing-batch-0-stopped")

    def count():
        aggregates.start_referrer_counts(spark, landed, f"{out_dir}/counts", f"{out_dir}/checkpoint", jobs.ReferralFilter(
            start=dt.date(2023, 1, 1), end=dt.date(2023, 12, 31)))
        return [r["referral_count"] for r in aggregates.current_referrer_counts(spark, f"{out_dir}/counts").collect()]

    landing.write_batch_once(rows, landed, 0)
    assert count() == [3]
    landing.write_batch_once(rows, landed, 0)  # the batch is run again after the restart
    assert count() == [3]
    assert landing.read_landed(spark, landed).count() == 3


def test_unreadable_state_fails_the_batch(spark, out_dir):
    os.makedirs(f"{out_dir}/days/batch=0")
    with open(f"{out_dir}/days/batch=0/part-0.parquet", "wb") as f:
        f.write(b"not a table")
    with pytest.raises(Exception):
        lateness._previous(spark, f"{out_dir}/days", lateness.DAYS_SCHEMA, 5).collect()
    assert lateness._previous(spark, f"{out_dir}/absent", lateness.DAYS_SCHEMA, 5) is None


def test_upsert_can_be_repeated_after_a_stop(spark, out_dir, folder_of):
    landed = jobs.landed_rows(spark, folder_of([export_row(1, "2023-03-01"), export_row(1, "2023-03-01"), export_row(2, None)]))
    table = f"{out_dir}/current"
    landed.limit(1).write.parquet(f"{table}/version=0")
    os.remove(f"{table}/version=0/_SUCCESS")
    assert latest.upsert_into_current(landed, table).count() == 2
    assert spark.read.schema(landed.schema).parquet(f"{table}/version=0").count() == 1  # left as it was found
    newer = landed.where("referral_id = 2").withColumns({"exported_at": F.lit(TIME + dt.timedelta(days=1)), "source_file": F.lit("b"),
                                                         "site_state": F.lit("installed")}).select(landed.columns)
    merged = latest.upsert_into_current(newer, table)
    assert sorted((r.referral_id, r.site_state) for r in merged.collect()) == [(1, None), (2, "installed")]


def test_landing_never_overwrites(spark, out_dir, folder_of):
    source = f"{folder_of([export_row(1, '2023-03-01')])}/referral_rows.parquet"
    spark.range(3).write.parquet(f"{out_dir}/kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.land_exports(spark, source, f"{out_dir}/kept", f"{out_dir}/rejected")
    assert spark.read.parquet(f"{out_dir}/kept").count() == 3


def test_blank_workbook_is_rejected(spark, out_dir):
    os.makedirs(f"{out_dir}/books")
    with open(f"{out_dir}/books/blank.xlsx", "wb") as f:
        out = io.BytesIO()
        SheetWriter(out, "Sheet1", []).close()
        f.write(out.getvalue())
    assert jobs.ingest_workbook_folder(spark, f"{out_dir}/books", f"{out_dir}/out").count() == 0
    rejected = spark.read.parquet(f"{out_dir}/out/rejected").collect()
    assert [tuple(r) for r in rejected] == [("blank.xlsx", "missing_header")]
    cells = workbook_files.read_workbook_cells(spark, f"{out_dir}/books")
    assert workbook_cells.workbook_row_counts(workbook_cells.decode_cells(cells)).first()["data_rows"] == 0


def test_folders_given_as_file_uris(spark, out_dir):
    assert mounted_path("file:/a/b") == mounted_path("file:///a/b") == mounted_path("/a/b") == "/a/b"
    workbook_files.write_workbooks(spark.range(3), f"file:{out_dir}/books")
    assert workbook_files.read_workbooks(spark, f"{out_dir}/books").count() == 3


def test_publishing_keeps_what_is_there(spark, out_dir):
    publish(spark.range(3), f"{out_dir}/table")
    publish(spark.range(5), f"{out_dir}/table")
    assert spark.read.parquet(f"{out_dir}/table").count() == 3
