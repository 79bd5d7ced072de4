"""Replacing a stored month, reading seeds exactly, and finding the types of raw files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline import schemas
from fareline.plans import corrections, drift
from fareline.sources import files, layout

TRIPS = "pickup timestamp, PULocationID long, total_amount double"


def _at(month, day=3):
    return dt.datetime(2021, month, day, 12)


@pytest.fixture
def stored(spark, tmp_out):
    trips = spark.createDataFrame([(_at(1), 4, 10.1), (_at(1), 5, 0.2), (_at(1), 5, 0.2), (_at(2), 5, -3.0)], TRIPS)
    paths = f"{tmp_out}/trips", f"{tmp_out}/report"
    corrections.store_months(spark, trips, "pickup", *paths)
    return paths


def _apply(spark, rows, paths):
    report = corrections.replace_month(spark, spark.createDataFrame(rows, TRIPS), "pickup", "2021-01", *paths)
    return sorted(map(tuple, report.collect()))


FEBRUARY = (5, dt.date(2021, 2, 1), 1, Decimal("-3.00"))


def test_only_the_corrected_month_changes(spark, stored):
    def february_files():
        trips = spark.read.parquet(stored[0]).where("month = '2021-02-01'")
        return [tuple(r) for r in trips.select("_metadata.file_path", "_metadata.file_modification_time").collect()]

    before = february_files()
    want = [(5, dt.date(2021, 1, 1), 2, Decimal("0.30")), FEBRUARY]
    for _ in range(2):
        assert _apply(spark, [(_at(1), 5, 0.1), (_at(1), 5, 0.2)], stored) == want
    assert february_files() == before


def test_an_empty_correction_empties_the_month(spark, stored):
    assert _apply(spark, [], stored) == [FEBRUARY]


def test_trips_of_another_month_are_refused(spark, stored):
    with pytest.raises(ValueError):
        _apply(spark, [(_at(2), 5, 1.0)], stored)


def test_seed_text_stays_as_written(spark, tmp_out):
    lines = ['"locationid","borough","zone","service_zone"', '"7","N/A"," Pier, ""Old"" ","NA"', '"8","","O\'Hara é",""']
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{tmp_out}/seed")
    for load in ("first", "second"):
        seed = files.load_seed(spark, f"{tmp_out}/seed", schemas.ZONES)
        table = layout.create_table_as(spark, "seed_text_check", seed, f"{tmp_out}/{load}")
        assert sorted(map(tuple, table.collect())) == [
            (7, "N/A", ' Pier, "Old" ', "NA"), (8, "", "O'Hara é", "")]


@pytest.mark.parametrize("values, kind", [
    (["1", "-20", None, ""], "bigint"), (["1", "2.5"], "double"), (["-1.5E-4", "7"], "double"),
    (["2021-01-31 10:00:00", None], "timestamp"), (["2021-02-31 10:00:00"], "string"),
    (["1", "2021-01-31 10:00:00"], "string"), ([" 1"], "string"), ([None, ""], "none"),
])
def test_narrowest_type_that_fits_every_field(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert df.agg(drift.inferred_type(F.col("c"))).first()[0] == kind


def test_drift_against_declaration_and_other_services(spark):
    raw = {"a": spark.createDataFrame([("1", "x")], "n string, own string"),
           "b": spark.createDataFrame([("1.5", "x")], "n string, Own string")}
    declared = {"a": spark.createDataFrame([], "n long, own string").schema,
                "b": spark.createDataFrame([], "n long, Own string").schema}
    got = {(r.service, r.column_name): (r.position, r.differs, r.conflicts)
           for r in drift.schema_drift(raw, declared).collect()}
    assert got == {("a", "n"): (1, False, True), ("a", "own"): (2, False, False),
                   ("b", "n"): (1, True, True), ("b", "Own"): (2, False, False)}
