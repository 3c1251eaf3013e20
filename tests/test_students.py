"""The learner jobs against their reference SQL, edge cases and the load and publish flow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.functions import numbers, text
from martkit.plans import students
from martkit.sources import  specs


def test_contact_shapes(spark):
    # Made-up addresses and emails in both delivered contact layouts.
    rows = [
        ('{"mailing_address": "12 \\"Oak\\" St, Town", "email": " a@b.example "}',),
        ('{"mailing_address:31 Mill Lane", "email:kai@mail.example"}',),
        ('{"mailing_address:9 Elm Rd"}',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "c string").select(
        text.contact_field("c", "mailing_address").alias("a"), text.contact_field("c", "email").alias("e"))
    assert [tuple(r) for r in df.collect()] == [
        ('12 "Oak" St, Town', "a@b.example"), ("31 Mill Lane", "kai@mail.example"),
        ("9 Elm Rd", None), (None, None)]


def test_name_split(spark):
    # Made-up names.
    rows = [("Ada",), ("Ada  de  Vries",), ("   ",), (None,), (" Bo Li ",)]
    df = spark.createDataFrame(rows, "n string").select(
        text.first_name("n").alias("f"), text.last_name("n").alias("l"))
    assert [tuple(r) for r in df.collect()] == [
        ("Ada", ""), ("Ada", "de Vries"), (None, None), (None, None), ("Bo", "Li")]


def test_number_parsing(spark):
    rows = [("7",), ("7.0",), ("7.5",), ("x",), ("9007199254740993",), (" 8 ",), ("NaN",), ("",)]
    df = spark.createDataFrame(rows, "v string").select(
        numbers.parse_whole_number("v").alias("w"), numbers.parse_decimal_number("v").alias("d"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [7, 7, None, None, 9007199254740993, 8, None, None]
    assert [g[1] for g in got] == [7.0, 7.0, 7.5, None, 9007199254740993.0, 8.0, None, None]


def _raw(spark, rows):
    return spark.createDataFrame(rows, specs.STUDENTS_RAW)


# Invented learner rows for the tests below.
LEARNERS = [
    (1, "Imke Vos", "1987-06-14", "F", '{"mailing_address:8 Quay Row, Norhaven", "email:imke.vos@post.example"}',
     "1", "11", "2", "63.25"),
    (2, "Ann Lee", "2001-02-30", "F", None, "9", "1", None, "n/a"),
    (3, "Bo", None, "N", None, "9", "2", "3", "1"),
    (3, "Bo", None, "N", None, "9", "2", "3", "2"),
    (None, "Nobody", None, None, None, None, None, None, None),
]


def test_orphans_and_report_keys(spark):
    raw = _raw(spark, LEARNERS + [LEARNERS[0]])
    jobs_df = spark.createDataFrame([(1, "Bridge Inspection", 51500)] * 2, specs.JOBS)
    courses = spark.createDataFrame([(2, "Surveying", 240)], specs.COURSES)
    clean = students.clean_students(raw)
    assert clean.count() == 5
    findings = {(r.column_name, r.key_value): r.n_rows
                for r in students.foreign_key_findings(clean, jobs_df, courses).collect()}
    assert findings == {("job_id", 9): 3, ("current_career_path_id", 3): 2}
    report = students.student_report(clean, jobs_df, courses)
    assert report.count() == 5
    imke = report.where(F.col("uuid") == 1).collect()[0]
    assert (imke.first_name, imke.email, imke.job_id, imke.career_path_name) == (
        "Imke", "imke.vos@post.example", 1, "Surveying")
    assert report.where(F.col("uuid") == 3).select("job_id").distinct().collect()[0][0] is None


def test_profiles_follow_stored_columns(spark, scratch):
    from martkit.operators import profile
    spark.createDataFrame([("x", 1, "n")], "career_path_name string, career_path_id int, note string").write.parquet(f"{scratch}/t")
    got = profile.profile_tables({"courses": spark.read.parquet(f"{scratch}/t")}).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in got] == [
        ("career_path_name", "string"), ("career_path_id", "int"), ("note", "string")]
