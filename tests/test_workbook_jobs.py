import os

import pytest

from referlens.plans import workbook_jobs
from referlens.schema import SOURCE_HEADERS
from referlens.sources import workbook_files


@pytest.fixture()
def uploads(spark, out_dir):
    """Three workbooks: one with two extra columns, the last without values, one undated, one without the required headers."""
    columns = ", ".join(f"{c} string" for c in SOURCE_HEADERS)

    def write(name, rows, *extra):
        df = spark.createDataFrame([tuple(r.get(c) for c in [*SOURCE_HEADERS, *extra]) for r in rows],
                                   columns + "".join(f", `{c}` string" for c in extra)).coalesce(1)
        workbook_files.write_workbooks(df, f"{out_dir}/in/{name}", headers=SOURCE_HEADERS)

    write("a", [{"created_at": "2023-01-02 08:00", "referrer_name": "Ana", "Canal": "web"},
                {"created_at": "2023-01-03", "referrer_name": "Ana"},
                {"created_at": "2023-01-03 09:00", "referrer_name": "Bea"}, {"referrer_name": "Bea"}], "Canal", "Vacía")
    write("b", [{"referrer_name": "Ana"}])
    workbook_files.write_workbooks(spark.range(2).coalesce(1), f"{out_dir}/in/c")
    return f"{out_dir}/in", f"{out_dir}/out"


def _detail_of(folder, name):
    """The folder that holds the detail of the uploads below ``name``."""
    found = [d for d, _, files in os.walk(folder) if f"workbook={name}/" in d + "/" and any(f.endswith(".xlsx") for f in files)]
    assert len(found) == 1
    return found[0]


def test_each_workbook_has_its_own_dashboard(spark, uploads):
    ranking = workbook_jobs.workbook_dashboards(spark, *uploads).collect()
    # The last day ends at its first moment, and undated rows are left out.
    assert [(r.source_file[0], r.referrer_name, r.referral_count, r.position) for r in ranking] == [("a", "Ana", 2, 1)]
    folder = uploads[1]
    assert [r.source_file[0] for r in spark.read.parquet(f"{folder}/undated").collect()] == ["b"]
    assert [(r.workbook[0], r.reason) for r in spark.read.parquet(f"{folder}/rejected").collect()] == [("c", "missing_header")]
    # Every upload has a detail of its own, with its own headers and no others.
    required = set(SOURCE_HEADERS.values())
    for name, extra, rows in (("a", {"Canal", "Vacía"}, ["", "web"]), ("b", set(), [])):
        detail = workbook_files.read_workbooks(spark, _detail_of(f"{folder}/detail", name))
        assert set(detail.columns) == required | extra
        assert sorted(r["Canal"] or "" for r in detail.collect()) == rows if rows else detail.count() == 0


def test_combined_table_keeps_every_column(spark, uploads):
    cells = workbook_jobs.consolidate_workbooks(spark, *uploads).collect()
    assert len(cells) == 9
    assert [(r.source_file[0], r.source_row, r.value) for r in cells if r.header == "Canal"] == [("a", 2, "web")]
    combined = workbook_files.read_workbooks(spark, f"{uploads[1]}/combined")
    assert combined.count() == 5 and set(combined.columns) == {*SOURCE_HEADERS.values(), "Canal", "Vacía"}
