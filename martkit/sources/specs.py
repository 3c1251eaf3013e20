"""Declared schemas and keys of the raw deliveries and of the tables the jobs write."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text, without a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TRIP_RAW = _schema(
    "trip_duration bigint, start_time string, stop_time string, "
    "start_station_id bigint, start_station_name string, "
    "start_station_latitude double, start_station_longitude double, "
    "end_station_id bigint, end_station_name string, "
    "end_station_latitude double, end_station_longitude double, "
    "bike_id bigint, user_type string, birth_year bigint, gender bigint, source_file string"
)

WEATHER_RAW = _schema(
    "station string, name string, date string, awnd double, pgtm double, "
    "prcp double, snow double, snwd double, tavg double, tmax double, tmin double, "
    "tsun double, wdf2 double, wdf5 double, wsf2 double, wsf5 double"
)

STUDENTS_RAW = _schema(
    "uuid bigint, name string, dob string, sex string, contact_info string, "
    "job_id string, num_course_taken string, current_career_path_id string, "
    "time_spent_hrs string"
)

COURSES = _schema("career_path_id bigint, career_path_name string, hours_to_complete bigint")

JOBS = _schema("job_id bigint, job_category string, avg_salary bigint")

RAW_TABLES: dict[str, T.StructType] = {
    "trip_raw": TRIP_RAW,
    "weather_raw": WEATHER_RAW,
    "students_raw": STUDENTS_RAW,
    "courses": COURSES,
    "jobs": JOBS,
}

# Star schema of the rental mart.
STATION = _schema("id bigint, name string, latitude double, longitude double")
WEATHER = _schema(
    "id bigint, date date, avg_wind_speed double, precipitation double, snowfall double, "
    "snow_depth double, avg_temp double, max_temp double, min_temp double, "
    "fast_wind_2s_dir double, fast_wind_5s_dir double, fast_wind_2s_speed double, "
    "fast_wind_5s_speed double"
)
BIKE = _schema("id bigint, number string")
TRIP = _schema(
    "id bigint, start_station_id bigint, end_station_id bigint, start_time timestamp_ntz, "
    "stop_time timestamp_ntz, bike_id bigint, duration double, user_type string, "
    "gender string, birth_year bigint"
)

# Learner tables.
STUDENTS = _schema(
    "uuid bigint, first_name string, last_name string, dob date, sex string, "
    "mailing_address string, email string, job_id bigint, num_course_taken bigint, "
    "current_career_path_id bigint, time_spent_hrs double"
)
STUDENT_REPORT = _schema(
    "uuid bigint, first_name string, last_name string, dob date, sex string, "
    "mailing_address string, email string, num_course_taken bigint, time_spent_hrs double, "
    "job_id bigint, job_category string, avg_salary bigint, career_path_id bigint, "
    "career_path_name string, hours_to_complete bigint"
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema, primary key and foreign keys."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)


STUDENTS_SPEC = TableSpec(
    "students",
    STUDENTS,
    ("uuid",),
    (
        ForeignKey("job_id", "student_jobs", "job_id"),
        ForeignKey("current_career_path_id", "courses", "career_path_id"),
    ),
)
COURSES_SPEC = TableSpec("courses", COURSES, ("career_path_id",))
STUDENT_JOBS_SPEC = TableSpec("student_jobs", JOBS, ("job_id",))

RENTAL_SPECS = {
    "station": TableSpec("station", STATION, ("id",)),
    "weather": TableSpec("weather", WEATHER, ("id",)),
    "bike": TableSpec("bike", BIKE, ("id",)),
    "trip": TableSpec(
        "trip",
        TRIP,
        ("id",),
        (
            ForeignKey("start_station_id", "station", "id"),
            ForeignKey("end_station_id", "station", "id"),
            ForeignKey("bike_id", "bike", "id"),
        ),
    ),
}
