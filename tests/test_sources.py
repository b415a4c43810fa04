"""Raw CSV exports: column binding by name, lineage and missing-value tokens."""

import os
import tempfile

from pyspark.sql import types as T

from shipcast.operators import clean as C
from shipcast.plans.shipments import analysis_frame
from shipcast.sources.tables import list_csv_files, read_optional, read_raw_csv


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_reordered_headers_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up yearly exports for the test; the second file orders its columns differently.
    write(folder, "export_a_2024.csv", "ACTUALSHIPDATE,CATEGORY,WHSEID,BRAND,Total QTY,Total CBM\n"
                                       "2024-01-02,dry,wh1,alpha,10,1.5\n")
    write(folder, "export_a_2025.csv", "BRAND,Total CBM,ACTUALSHIPDATE,WHSEID,CATEGORY,Total QTY\n"
                                       "beta,2.5,2025-01-07,wh2,chilled,20\n")
    files = list_csv_files(spark, folder)
    assert len(files) == 2
    raw = read_raw_csv(spark, files)
    clean = {(r.brand, r.category, r.total_qty, r.total_cbm, r.source_file)
             for r in C.clean_lines(raw).collect()}
    assert clean == {("ALPHA", "DRY", 10.0, 1.5, "export_a_2024.csv"),
                     ("BETA", "CHILLED", 20.0, 2.5, "export_a_2025.csv")}


def test_missing_value_tokens_read_as_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write(folder, "export_b_2024.csv", "ACTUALSHIPDATE,CATEGORY,WHSEID,BRAND,Total QTY,Total CBM\n"
                                             "2024-01-02,N/A,wh1,alpha,10,1.5\n")
    raw = read_raw_csv(spark, [path], null_tokens=("N/A",))
    assert raw.first()["CATEGORY"] is None


def test_no_csv_files_is_an_error(spark):
    try:
        list_csv_files(spark, tempfile.mkdtemp(prefix="csv-"))
    except FileNotFoundError:
        return
    raise AssertionError("an empty folder was accepted")


def test_absent_optional_table_reads_empty(spark):
    schema = T.StructType([T.StructField("a", T.StringType())])
    df = read_optional(spark, os.path.join(tempfile.mkdtemp(), "absent"), schema)
    assert df.count() == 0 and df.schema == schema


def test_analysis_frame_rolls_up_raw_lines_only(spark):
    raw = spark.createDataFrame([("2024-01-02", "dry", "w", "b", "1", "1", "f")],
                                "actual_ship_date string, category string, whseid string, brand string, "
                                "total_qty string, total_cbm string, source_file string")
    assert "week_start" in analysis_frame(raw).columns
    weekly = spark.createDataFrame([("2024-01-01", "A")], "week_start string, category string")
    assert analysis_frame(weekly).columns == ["week_start", "category"]


def test_clean_job_over_a_csv_folder(spark):
    from shipcast.plans.shipments import clean_export_folder
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up export with a repeated line and a missing-value token.
    write(folder, "export_c_2024.csv", "ACTUALSHIPDATE,CATEGORY,WHSEID,BRAND,Total QTY,Total CBM\n"
                                       "2024-01-02,dry,wh1,alpha,10,1.5\n2024-01-02,dry,wh1,alpha,10,1.5\n"
                                       "2024-01-03,NA,wh1,alpha,1,1\n")
    out = clean_export_folder(spark, folder, tempfile.mkdtemp(prefix="clean-"))
    assert out.count() == 1
