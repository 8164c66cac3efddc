"""The extract's own columns decide what is loaded; all rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from epiframe.operators.reshape import wide_to_long
from epiframe.plans import etl
from epiframe.sources.tables import write_csv
from epiframe.sources.wide import read_wide
from epiframe.sources.workspace import fresh_dir
from epiframe.streaming import ingest as I

COLUMNS = "location_key string, date string, latitude double, longitude double, new_confirmed double"


def _extract(spark, rows, columns=COLUMNS):
    path = fresh_dir(spark, "extract") + "/wide"
    spark.createDataFrame(rows, columns).write.parquet(path)
    return path


def test_an_undeclared_indicator_is_loaded(spark):
    path = _extract(spark, [("a", "2023-01-01", 1.0, 2.0, 3.0, "4")], COLUMNS + ", new_indicator string")
    got = {(r.indicator, r.value) for r in wide_to_long(read_wide(spark, path)).collect()}
    assert got == {("new_confirmed", 3.0), ("new_indicator", 4.0)}


def test_columns_of_all_files_are_read(spark):
    path = _extract(spark, [("a", "2023-01-01", 1.0, 2.0, 3.0)])
    spark.createDataFrame([("b", 7)], "location_key string, later int").write.mode("append").parquet(path)
    rows = {r.location_key: r for r in read_wide(spark, path).collect()}
    assert rows["a"].later is None and rows["b"].later == 7 and rows["b"].latitude is None


def test_a_missing_date_is_reported_and_loaded_as_null(spark):
    path = _extract(spark, [("a", 1.0, 2.0, 3.0)], "location_key string, latitude double, longitude double, m double")
    dest = fresh_dir(spark, "load") + "/facts"
    result = etl.run_load_chain(spark, path, dest)
    assert result.missing_columns == ["date"]
    assert result.validation_table(spark).first().missing_columns == ["date"]
    row = spark.read.parquet(dest).first()
    assert row.date is None and row.value == 3.0


def test_missing_coordinates_fail(spark):
    path = _extract(spark, [("a", "2023-01-01", 2.0)], "location_key string, date string, longitude double")
    dest = fresh_dir(spark, "load") + "/facts"
    with pytest.raises(ValueError, match="latitude"):
        etl.run_load_chain(spark, path, dest)


def test_csv_columns_are_found_by_name(spark):
    path = fresh_dir(spark, "extract") + "/wide"
    rows = spark.createDataFrame([("a", "2023-01-01", 1.5, 2.5, 3.0)], COLUMNS)
    write_csv(rows.select(*reversed(rows.columns)), path)
    assert read_wide(spark, path, fmt="csv").collect() == rows.collect()


def test_csv_files_with_different_headers_fail(spark):
    path = fresh_dir(spark, "extract") + "/wide"
    rows = spark.createDataFrame([("a", "2023-01-01", 1.5, 2.5, 3.0)], COLUMNS)
    write_csv(rows, path)
    write_csv(rows.select(*reversed(rows.columns)), path, mode="append")
    with pytest.raises(Exception, match="(?i)header"):
        read_wide(spark, path, fmt="csv").collect()


def test_a_load_keeps_stored_columns_that_it_lacks(spark):
    dest = fresh_dir(spark, "load") + "/facts"
    spark.createDataFrame([("old", 5)], "location_key string, reviewed int").write.parquet(dest)
    long = wide_to_long(read_wide(spark, _extract(spark, [("a", "2023-01-01", 1.0, 2.0, 3.0)])))
    etl.load_long(spark, long, dest, "admin", keep_columns=True)
    rows = spark.read.parquet(dest).collect()
    assert [(r.location_key, r.value, r.reviewed) for r in rows] == [("a", 3.0, None)]


def test_ingest_batches_have_unique_ids_without_end(spark):
    table = fresh_dir(spark, "ingest") + "/facts"
    first = spark.createDataFrame([(f"k{i}", "2023-01-01", None, 2.0, 3.0) for i in range(50)], COLUMNS)
    more = first.union(spark.createDataFrame([("new", None, 1.0, 2.0, None)], COLUMNS))
    I.store_batch(first, 70_000, table)
    I.store_batch(more, 70_001, table)
    I.store_batch(more, 70_002, table)
    ids = sorted(r.record_id for r in I.read_ingested(spark, table).collect())
    assert ids == list(range(51))


def test_a_replayed_ingest_batch_replaces_its_rows(spark):
    table = fresh_dir(spark, "ingest") + "/facts"
    rows = spark.createDataFrame([(f"k{i}", "2023-01-01", 1.0, 2.0, 3.0) for i in range(20)], COLUMNS)
    I.store_batch(rows.where("location_key < 'k15'"), 0, table)
    I.store_batch(rows.where("location_key < 'k18'"), 1, table)  # broke off halfway: part of the batch is stored
    I.store_batch(rows, 1, table)
    got = I.read_ingested(spark, table)
    assert got.count() == 20 and got.select("location_key").distinct().count() == 20
    assert got.select("record_id").distinct().count() == 20


def test_csv_stream_reads_line_breaks_in_text(spark):
    run = fresh_dir(spark, "ingest")
    rows = spark.createDataFrame([("a", "2023-01-01", 1.0, 2.0, "two\nlines"), ("b", "2023-01-01", 1.0, 2.0, "5")],
                                 COLUMNS.replace("new_confirmed double", "notes string"))
    write_csv(rows.coalesce(1), f"{run}/in")
    I.start_wide_ingest(spark, f"{run}/in", f"{run}/facts", f"{run}/ckpt", schema=rows.schema,
                        fmt="csv").awaitTermination()
    got = {(r.location_key, r.value) for r in I.read_ingested(spark, f"{run}/facts").collect()}
    assert got == {("a", None), ("b", 5.0)}
