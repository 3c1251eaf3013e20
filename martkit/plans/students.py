"""Learner refresh: clean learner records, check keys, load typed tables, export a report.

Cleaning is one distinct followed by one ``select`` of native expressions.
Lookups (job categories, career paths) are deduplicated and left-joined;
Spark broadcasts them when their measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import calendar as cal
from martkit.functions import numbers, text
from martkit.operators import dedupe, integrity
from martkit.operators.graph import connected_components
from martkit.plans.rentals import CLEAN_WEATHER_SQL
from martkit.session import reliable_checkpoint

CLEAN_COLUMNS = ["uuid", "first_name", "last_name", "dob", "sex", "mailing_address", "email",
                 "job_id", "num_course_taken", "current_career_path_id", "time_spent_hrs"]

REPORT_COLUMNS = ["uuid", "first_name", "last_name", "dob", "sex", "mailing_address", "email",
                  "num_course_taken", "time_spent_hrs", "job_id", "job_category", "avg_salary",
                  "career_path_id", "career_path_name", "hours_to_complete"]


def clean_students(raw: DataFrame) -> DataFrame:
    """Distinct learner rows with contact and name split and typed numbers and dates."""
    return raw.dropDuplicates().select(
        "uuid",
        text.first_name("name").alias("first_name"),
        text.last_name("name").alias("last_name"),
        cal.parse_iso_date("dob").alias("dob"),
        "sex",
        text.contact_field("contact_info", "mailing_address").alias("mailing_address"),
        text.contact_field("contact_info", "email").alias("email"),
        numbers.parse_whole_number("job_id").alias("job_id"),
        numbers.parse_whole_number("num_course_taken").alias("num_course_taken"),
        numbers.parse_whole_number("current_career_path_id").alias("current_career_path_id"),
        numbers.parse_decimal_number("time_spent_hrs").alias("time_spent_hrs"),
    )


def typing_findings(raw: DataFrame) -> DataFrame:
    """``uuid, column_name, raw_value``: values that are neither missing nor blank, yet null once cleaned."""
    typed = {"dob": cal.parse_iso_date("dob"), "time_spent_hrs": numbers.parse_decimal_number("time_spent_hrs"),
             **{c: numbers.parse_whole_number(c) for c in ("job_id", "num_course_taken", "current_career_path_id")}}
    lost = [F.when(F.regexp_like(F.col(c), F.lit(r"(?U)\S")) & value.isNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c, value in typed.items()]
    return raw.select("uuid", F.inline(F.array_compact(F.array(*lost)))).distinct()


def person_links(clean: DataFrame) -> DataFrame:
    """``src, dst``: learner ids that share an email, or a full name and birth date, in lower case.

    Each id is linked to the smallest one that shares the trait, so a trait held by many gives one link each.
    """
    name = [F.nullif(F.lower(c), F.lit("")) for c in ("first_name", "last_name")]
    traits = F.array(F.concat(F.lit("email "), F.to_json(F.array(F.lower("email")))),
                     F.when(name[0].isNotNull() & name[1].isNotNull() & F.col("dob").isNotNull(),
                            F.concat(F.lit("name "), F.to_json(F.array(*name, F.col("dob").cast("string"))))))
    held = clean.where("uuid is not null").select(
        "uuid", F.when(F.col("email").isNull(), F.slice(traits, 2, 1)).otherwise(traits).alias("traits"))
    held = held.select("uuid", F.explode(F.array_compact("traits")).alias("trait")).distinct()
    first = held.groupBy("trait").agg(F.min("uuid").alias("src"))
    return held.join(first, "trait").where("uuid != src").select("src", F.col("uuid").alias("dst")).distinct()


def learner_identities(clean: DataFrame) -> DataFrame:
    """``uuid, person_id, n_accounts``: ids linked directly or through others are one person."""
    ids = clean.where("uuid is not null").select(F.col("uuid").alias("node")).distinct()
    persons = connected_components(ids, person_links(clean)).select(
        F.col("node").alias("uuid"), F.col("component").alias("person_id"))
    accounts = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return persons.join(accounts, "person_id").select("uuid", "person_id", "n_accounts")


def student_report(students: DataFrame, jobs: DataFrame, courses: DataFrame) -> DataFrame:
    """Every clean learner row with its job category and career path attributes.

    The ids come from the lookups, so an orphan key comes out null. Lookups are
    reduced to one row per id first, so repeated lookup rows do not multiply learners,
    and Spark leaves out the join with a lookup that a summary of the report does not use.
    """
    j = jobs.groupBy(F.col("job_id").alias("__job")).agg(
        F.min(F.struct("job_category", "avg_salary")).alias("job")).select("__job", "job.*")
    c = courses.groupBy(F.col("career_path_id").alias("__path")).agg(
        F.min(F.struct("career_path_name", "hours_to_complete")).alias("path")).select("__path", "path.*")
    joined = (students.join(j, students["job_id"] == j["__job"], "left")
              .join(c, students["current_career_path_id"] == c["__path"], "left"))
    return joined.select(
        *REPORT_COLUMNS[:9],
        F.col("__job").alias("job_id"), "job_category", "avg_salary",
        F.col("__path").alias("career_path_id"), "career_path_name", "hours_to_complete",
    )


def foreign_key_findings(students: DataFrame, jobs: DataFrame, courses: DataFrame) -> DataFrame:
    """Orphan job and career-path ids of clean learners, with the rows holding each."""
    relations = [("job_id", jobs, "job_id"), ("current_career_path_id", courses, "career_path_id")]
    parts = [
        integrity.orphan_keys(students, fk, parent, pk).select(
            F.lit("students").alias("table_name"), F.lit(fk).alias("column_name"),
            F.col("key_value").cast("long").alias("key_value"), "n_rows")
        for fk, parent, pk in relations
    ]
    return parts[0].unionByName(parts[1])


def primary_key_findings(students: DataFrame, courses: DataFrame, jobs: DataFrame,
                         weather: DataFrame | None = None) -> DataFrame:
    """Null or repeated keys over distinct rows of each table."""
    parts = [
        integrity.key_findings(students.dropDuplicates(), "uuid", "students"),
        integrity.key_findings(courses.dropDuplicates(), "career_path_id", "courses"),
        integrity.key_findings(jobs.dropDuplicates(), "job_id", "jobs"),
    ]
    if weather is not None:
        parts.append(integrity.key_findings(weather.dropDuplicates(), "date", "weather",
                                            F.date_format("date", "yyyy-MM-dd")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_by_key(students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One accepted row per non-null uuid, and every other row with a reason.

    Accepted plus rejected rows equal the input rows as a multiset: the
    rejects are the input minus one copy of each accepted row.

    Identical rows are first collapsed to one row with a copy count, and the
    accepted row is the least of the uuid's distinct rows, chosen by a ``min``
    over a struct; both aggregate partially before the shuffle, so a uuid or a
    group of copies holding a large share of rows never lands whole in one
    task, and extra copies are generated in spread chunks. Rows of a null uuid
    are rejected as ``null_key``, other extra rows as ``duplicate_key``.
    """
    groups = students.select(*CLEAN_COLUMNS).groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    packed = F.struct(*[F.col(c) for c in CLEAN_COLUMNS[1:]])
    chosen = (groups.where(F.col("uuid").isNotNull())
              .groupBy("uuid").agg(F.min(packed).alias("__row"))
              .select("uuid", *[F.col("__row")[c].alias(c) for c in CLEAN_COLUMNS[1:]]))
    accepted = chosen.select(*CLEAN_COLUMNS)
    # Null-safe match of each group with the accepted row of its uuid.
    hits = chosen.select(*[F.col(c).alias(f"__a_{c}") for c in CLEAN_COLUMNS], F.lit(1).alias("__hit"))
    cond = None
    for c in CLEAN_COLUMNS:
        m = F.col(c).eqNullSafe(F.col(f"__a_{c}"))
        cond = m if cond is None else cond & m
    tagged = groups.join(hits, cond, "left").select(
        *CLEAN_COLUMNS, (F.col("__copies") - F.coalesce(F.col("__hit"), F.lit(0))).alias("__extra"))
    rejected = dedupe.expand_counts(tagged.where(F.col("__extra") > 0), "__extra", "__i").select(
        *CLEAN_COLUMNS,
        F.when(F.col("uuid").isNull(), "null_key").otherwise("duplicate_key").alias("reason"))
    return accepted, rejected


def career_path_summary(report: DataFrame) -> DataFrame:
    """Learners, mean courses and mean hours per career path of the report."""
    return report.groupBy("career_path_id").agg(
        F.max("career_path_name").alias("career_path_name"),
        F.max("hours_to_complete").alias("hours_to_complete"),
        F.count_distinct("uuid").alias("learners"),
        F.avg("num_course_taken").alias("avg_courses"),
        F.avg("time_spent_hrs").alias("avg_hours_spent"),
    )


def job_category_summary(report: DataFrame) -> DataFrame:
    """Learners and mean hours per job category of the report."""
    return report.groupBy("job_id").agg(
        F.max("job_category").alias("job_category"),
        F.max("avg_salary").alias("avg_salary"),
        F.count_distinct("uuid").alias("learners"),
        F.avg("time_spent_hrs").alias("avg_hours_spent"),
    )


def path_progress(report: DataFrame) -> DataFrame:
    """Hours spent as a share of the path's planned hours, with a status."""
    rows = report.where(F.col("career_path_id").isNotNull() & F.col("hours_to_complete").isNotNull()
                        & F.col("time_spent_hrs").isNotNull() & (F.col("hours_to_complete") > 0))
    progress = F.col("time_spent_hrs") / F.col("hours_to_complete")
    return rows.select(
        "uuid", "career_path_id", "time_spent_hrs", "hours_to_complete",
        progress.alias("progress"),
        F.when(F.col("time_spent_hrs") == 0, "not_started")
        .when(progress >= 1, "complete").otherwise("in_progress").alias("status"),
    )


def email_domain_counts(students: DataFrame) -> DataFrame:
    """Learners and rows per lower-cased email domain."""
    return students.groupBy(text.email_domain("email").alias("domain")).agg(
        F.count_distinct("uuid").alias("learners"), F.count(F.lit(1)).alias("rows"))


def learners_by_birth_decade(students: DataFrame) -> DataFrame:
    """Learners and mean hours per birth decade and sex."""
    decade = (F.floor(F.year("dob") / 10) * 10).cast("int")
    return students.groupBy(decade.alias("decade"), "sex").agg(
        F.count_distinct("uuid").alias("learners"), F.avg("time_spent_hrs").alias("avg_hours_spent"))


def learner_field_quality(raw: DataFrame) -> DataFrame:
    """Missing, invalid and valid counts per raw learner field, in one pass."""
    rows = raw.dropDuplicates()
    checks = {
        "name": text.first_name("name"),
        "dob": cal.parse_iso_date("dob"),
        "contact_info": text.contact_field("contact_info", "email"),
        "job_id": numbers.parse_whole_number("job_id"),
        "num_course_taken": numbers.parse_whole_number("num_course_taken"),
        "current_career_path_id": numbers.parse_whole_number("current_career_path_id"),
        "time_spent_hrs": numbers.parse_decimal_number("time_spent_hrs"),
    }
    aggs = []
    for field, cleaned in checks.items():
        missing = F.col(field).isNull() | (F.trim(F.col(field)) == "")
        aggs += [F.count_if(missing).alias(f"{field}__m"),
                 F.count_if(~missing & cleaned.isNull()).alias(f"{field}__i"),
                 F.count_if(~missing & cleaned.isNotNull()).alias(f"{field}__v")]
    totals = rows.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__m").alias("missing"),
                 F.col(f"{f}__i").alias("invalid"), F.col(f"{f}__v").alias("valid"))
        for f in checks
    ])))


#: What a released group tells of its learners; the last one is given up first.
TRAITS = ("current_career_path_id", "job_id", "sex", "birth_decade")


def anonymous_groups(clean: DataFrame, k: int = 5) -> DataFrame:
    """Learner figures for outsiders, in groups of at least ``k``: ``traits_kept``, the traits, ``learners, avg_hours``.

    A learner whose rows differ in a value has none there. Learners in smaller groups lose a trait, the birth
    decade first, and are grouped anew among themselves; a last group below ``k`` is left out. ``avg_hours`` is
    the mean of those who have hours, null if they are fewer than ``k``.
    """
    values = clean.withColumn("birth_decade", (F.floor(F.year("dob") / 10) * 10).cast("int"))
    one = [F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in (*TRAITS, "time_spent_hrs")]
    people = values.groupBy("uuid").agg(*one)
    left = reliable_checkpoint(people.groupBy(*TRAITS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("time_spent_hrs").alias("hours"), F.count("time_spent_hrs").alias("timed")))
    out = None
    for kept in range(len(TRAITS), -1, -1):
        if kept < len(TRAITS):
            left = left.where(F.col("n") < k).groupBy(*TRAITS[:kept]).agg(*[F.sum(c).alias(c) for c in ("n", "hours", "timed")])
        lost = [F.lit(None).cast(people.schema[c].dataType).alias(c) for c in TRAITS[kept:]]
        released = left.where(F.col("n") >= k).select(
            F.lit(kept).alias("traits_kept"), *TRAITS[:kept], *lost, F.col("n").alias("learners"),
            F.when(F.col("timed") >= k, F.col("hours") / F.col("timed")).alias("avg_hours"))
        out = released if out is None else out.unionByName(released)
    return out


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables computing the same results, for the tests.

_WS = r"[^\s\p{Z}\x{0B}\x{85}]+"
_WHOLE = r"^([+-]?\d+)(\.0*)?$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _whole_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '{_WHOLE}') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '{_WHOLE}', 1) AS BIGINT) END")


def _decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _contact_sql(field: str) -> str:
    return (
        f"nullif(trim(CASE WHEN json_valid(contact_info) AND starts_with(ltrim(contact_info), '{{') "
        f"THEN json_extract_string(contact_info, '$.{field}') "
        f"WHEN regexp_matches(contact_info, '{field}:([^\"]*)') "
        f"THEN regexp_extract(contact_info, '{field}:([^\"]*)', 1) END), '')"
    )


_DOB_SQL = ("CASE WHEN regexp_matches(trim(dob), '^\\d{4}-\\d{2}-\\d{2}$') "
            "THEN CAST(try_strptime(trim(dob), '%Y-%m-%d') AS DATE) END")

CLEAN_STUDENTS_SQL = f"""
SELECT uuid,
       CASE WHEN len(w) > 0 THEN w[1] END AS first_name,
       CASE WHEN len(w) > 0 THEN array_to_string(w[2:], ' ') END AS last_name,
       {_DOB_SQL} AS dob, sex,
       {_contact_sql('mailing_address')} AS mailing_address,
       {_contact_sql('email')} AS email,
       {_whole_sql('job_id')} AS job_id,
       {_whole_sql('num_course_taken')} AS num_course_taken,
       {_whole_sql('current_career_path_id')} AS current_career_path_id,
       {_decimal_sql('time_spent_hrs')} AS time_spent_hrs
FROM (SELECT *, regexp_extract_all(coalesce(name, ''), '{_WS}') AS w
      FROM (SELECT DISTINCT * FROM students_raw))
"""

STUDENT_REPORT_SQL = f"""
WITH s AS ({CLEAN_STUDENTS_SQL}),
     j AS (SELECT DISTINCT * FROM jobs), c AS (SELECT DISTINCT * FROM courses)
SELECT s.uuid, s.first_name, s.last_name, s.dob, s.sex, s.mailing_address, s.email,
       s.num_course_taken, s.time_spent_hrs, j.job_id, j.job_category, j.avg_salary,
       c.career_path_id, c.career_path_name, c.hours_to_complete
FROM s LEFT JOIN j ON s.job_id = j.job_id LEFT JOIN c ON s.current_career_path_id = c.career_path_id
"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH s AS ({CLEAN_STUDENTS_SQL})
SELECT 'students' AS table_name, 'job_id' AS column_name, job_id AS key_value, count(*) AS n_rows
FROM s WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'students', 'current_career_path_id', current_career_path_id, count(*)
FROM s WHERE current_career_path_id IS NOT NULL
  AND current_career_path_id NOT IN (SELECT career_path_id FROM courses WHERE career_path_id IS NOT NULL)
GROUP BY 3
"""

CAREER_PATH_SUMMARY_SQL = f"""
SELECT career_path_id, max(career_path_name) AS career_path_name,
       max(hours_to_complete) AS hours_to_complete, count(DISTINCT uuid) AS learners,
       avg(num_course_taken) AS avg_courses, avg(time_spent_hrs) AS avg_hours_spent
FROM ({STUDENT_REPORT_SQL}) GROUP BY 1
"""

JOB_CATEGORY_SUMMARY_SQL = f"""
SELECT job_id, max(job_category) AS job_category, max(avg_salary) AS avg_salary,
       count(DISTINCT uuid) AS learners, avg(time_spent_hrs) AS avg_hours_spent
FROM ({STUDENT_REPORT_SQL}) GROUP BY 1
"""

PATH_PROGRESS_SQL = f"""
SELECT uuid, career_path_id, time_spent_hrs, hours_to_complete,
       time_spent_hrs / hours_to_complete AS progress,
       CASE WHEN time_spent_hrs = 0 THEN 'not_started'
            WHEN time_spent_hrs / hours_to_complete >= 1 THEN 'complete' ELSE 'in_progress' END AS status
FROM ({STUDENT_REPORT_SQL})
WHERE career_path_id IS NOT NULL AND hours_to_complete IS NOT NULL AND time_spent_hrs IS NOT NULL
  AND hours_to_complete > 0
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT CASE WHEN strpos(email, '@') > 0
            THEN nullif(trim(lower(regexp_extract(email, '@([^@]*)$', 1))), '') END AS domain,
       count(DISTINCT uuid) AS learners, count(*) AS rows
FROM ({CLEAN_STUDENTS_SQL}) GROUP BY 1
"""

CHECK_PRIMARY_KEYS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({CLEAN_STUDENTS_SQL})),
     c AS (SELECT DISTINCT * FROM courses), j AS (SELECT DISTINCT * FROM jobs),
     w AS (SELECT DISTINCT * FROM ({CLEAN_WEATHER_SQL}))
SELECT 'students' AS table_name, CAST(uuid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM s GROUP BY uuid HAVING count(*) > 1 OR uuid IS NULL
UNION ALL SELECT 'courses', CAST(career_path_id AS VARCHAR), count(*) FROM c
GROUP BY career_path_id HAVING count(*) > 1 OR career_path_id IS NULL
UNION ALL SELECT 'jobs', CAST(job_id AS VARCHAR), count(*) FROM j
GROUP BY job_id HAVING count(*) > 1 OR job_id IS NULL
UNION ALL SELECT 'weather', strftime(date, '%Y-%m-%d'), count(*) FROM w
GROUP BY date HAVING count(*) > 1 OR date IS NULL
"""

LEARNERS_BY_BIRTH_DECADE_SQL = f"""
SELECT CAST(floor(year(dob) / 10) * 10 AS INTEGER) AS decade, sex,
       count(DISTINCT uuid) AS learners, avg(time_spent_hrs) AS avg_hours_spent
FROM ({CLEAN_STUDENTS_SQL}) GROUP BY 1, 2
"""


def _quality_sql(field: str, cleaned: str) -> str:
    missing = f"({field} IS NULL OR trim({field}) = '')"
    return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) FILTER (WHERE NOT {missing} AND ({cleaned}) IS NULL) AS invalid, "
            f"count(*) FILTER (WHERE NOT {missing} AND ({cleaned}) IS NOT NULL) AS valid FROM d")


LEARNER_FIELD_QUALITY_SQL = "WITH d AS (SELECT *, regexp_extract_all(coalesce(name, ''), '" + _WS + \
    "') AS w FROM (SELECT DISTINCT * FROM students_raw)) " + " UNION ALL ".join([
        _quality_sql("name", "CASE WHEN len(w) > 0 THEN w[1] END"),
        _quality_sql("dob", _DOB_SQL),
        _quality_sql("contact_info", _contact_sql("email")),
        _quality_sql("job_id", _whole_sql("job_id")),
        _quality_sql("num_course_taken", _whole_sql("num_course_taken")),
        _quality_sql("current_career_path_id", _whole_sql("current_career_path_id")),
        _quality_sql("time_spent_hrs", _decimal_sql("time_spent_hrs")),
    ])


def _anonymous_sql(k: int = 5) -> str:
    """Level by level: groups of ``k`` or more are released, the others go on with a trait less."""
    one = ", ".join(f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}" for c in (*TRAITS, "time_spent_hrs"))
    steps = [f"l4 AS (SELECT {', '.join(TRAITS)}, count(*) AS n, sum(time_spent_hrs) AS hours, count(time_spent_hrs) AS timed "
             f"FROM (SELECT uuid, {one} FROM (SELECT *, CAST(year(dob) // 10 * 10 AS INTEGER) AS birth_decade FROM ({CLEAN_STUDENTS_SQL})) "
             "GROUP BY uuid) GROUP BY ALL)"]
    for kept in (3, 2, 1, 0):
        traits = "".join(f"{c}, " for c in TRAITS[:kept])
        steps.append(f"l{kept} AS (SELECT {traits}sum(n) AS n, sum(hours) AS hours, sum(timed) AS timed FROM l{kept + 1} WHERE n < {k} GROUP BY ALL)")
    released = " UNION ALL ".join(
        f"SELECT {kept} AS traits_kept, {', '.join(c if i < kept else 'NULL' for i, c in enumerate(TRAITS))}, CAST(n AS BIGINT) AS learners, "
        f"CASE WHEN timed >= {k} THEN hours / timed END AS avg_hours FROM l{kept} WHERE n >= {k}" for kept in (4, 3, 2, 1, 0))
    return f"WITH {', '.join(steps)} {released}"


RELEASE_ANONYMOUS_LEARNERS_SQL = _anonymous_sql()
