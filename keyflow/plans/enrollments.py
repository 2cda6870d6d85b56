"""Student, course and major jobs over ``enrollments`` and ``majors``.

Students compare exactly as written; a null student is one key of its own
and matches null. Lists keep repeats and sort ascending (strings by code
point) with nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.aggregate import count_per_key, distinct, group_values
from keyflow.operators.joins import cogroup
from keyflow.operators.pairs import pairs_within
from keyflow.operators.rows import swap_key_value
from keyflow.operators.slots import assign_slots
from keyflow.session import materialize
from keyflow.sources.tables import read_table

# Per student, all courses and all majors side by side ([] where absent).
ENROLLMENT_PROFILE_SQL = """
WITH e AS (SELECT student, list(course ORDER BY course ASC NULLS LAST) AS courses FROM enrollments GROUP BY student),
     m AS (SELECT student, list(major ORDER BY major ASC NULLS LAST) AS majors FROM majors GROUP BY student)
SELECT coalesce(e.student, m.student) AS student,
       coalesce(e.courses, CAST([] AS INTEGER[])) AS courses,
       coalesce(m.majors, CAST([] AS VARCHAR[])) AS majors
FROM e FULL OUTER JOIN m ON e.student IS NOT DISTINCT FROM m.student
"""

# All courses of each student, repeats kept.
COURSES_PER_STUDENT_SQL = """
SELECT student, list(course ORDER BY course ASC NULLS LAST) AS courses FROM enrollments GROUP BY student
"""

# Enrollment rows per student.
ENROLLMENTS_PER_STUDENT_SQL = "SELECT student, count(*) AS n FROM enrollments GROUP BY student"

# Enrollment rows per course.
ENROLLMENTS_PER_COURSE_SQL = "SELECT course, count(*) AS n FROM enrollments GROUP BY course"

# Distinct enrollment pairs.
DISTINCT_ENROLLMENTS_SQL = "SELECT DISTINCT student, course FROM enrollments"

# Distinct students and their number of distinct non-null courses.
DISTINCT_STUDENTS_SQL = "SELECT student, count(DISTINCT course) AS n_courses FROM enrollments GROUP BY student"

# Students of each course, repeats kept.
COURSE_STUDENTS_SQL = """
SELECT course, list(student ORDER BY student ASC NULLS LAST) AS students FROM enrollments GROUP BY course
"""

# Students present in exactly one of the two tables, and which one.
STUDENTS_IN_ONE_TABLE_SQL = """
SELECT student, min(side) AS side
FROM (SELECT DISTINCT student, 'enrollments' AS side FROM enrollments
      UNION ALL SELECT DISTINCT student, 'majors' AS side FROM majors)
GROUP BY student HAVING count(*) = 1
"""

# Distinct students per (course, major) reached through a shared student.
COURSE_MAJOR_MIX_SQL = """
SELECT e.course, m.major, count(*) AS n_students
FROM (SELECT DISTINCT student, course FROM enrollments WHERE student IS NOT NULL AND course IS NOT NULL) e
JOIN (SELECT DISTINCT student, major FROM majors WHERE major IS NOT NULL) m ON e.student = m.student
GROUP BY e.course, m.major
"""

# The bag of keys and the bag of values (as text), stated as counts.
ENROLLMENT_KEYS_VALUES_SQL = """
SELECT 'key' AS part, student AS item, count(*) AS n FROM enrollments GROUP BY student
UNION ALL
SELECT 'value' AS part, CAST(course AS VARCHAR) AS item, count(*) AS n FROM enrollments GROUP BY course
"""

# Per course: distinct students, and courses that share at least one of them.
COURSE_CONFLICTS_SQL = """
WITH taken AS (SELECT DISTINCT student, course FROM enrollments WHERE student IS NOT NULL AND course IS NOT NULL)
SELECT a.course, count(DISTINCT a.student) AS n_students, count(DISTINCT b.course) AS n_conflicts
FROM taken a LEFT JOIN taken b ON a.student = b.student AND a.course <> b.course GROUP BY a.course
"""


def _enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enrollments")


def _majors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "majors")


def enrollment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student in either table: all courses and all majors, co-grouped in one shuffle."""
    return cogroup({"courses": _enrollments(spark, base_dir), "majors": _majors(spark, base_dir)}, "student")


def courses_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """All course values of each student, duplicates included."""
    return group_values(_enrollments(spark, base_dir), ["student"], "course", "courses")


def enrollments_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment rows per student."""
    return count_per_key(_enrollments(spark, base_dir), ["student"])


def enrollments_per_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment rows per course."""
    return count_per_key(_enrollments(spark, base_dir), ["course"])


def distinct_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment pairs with exact repeats removed."""
    return distinct(_enrollments(spark, base_dir))


def distinct_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct student and the number of distinct non-null courses they take."""
    return (_enrollments(spark, base_dir).groupBy("student")
            .agg(F.count_distinct("course").alias("n_courses")))


def course_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses as keys: every student of each course, repeats kept."""
    by_course = swap_key_value(_enrollments(spark, base_dir), "student", "course")
    return group_values(by_course, ["course"], "student", "students")


def students_without_major(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students with enrollments but no majors row ('enrollments'), or the reverse ('majors')."""
    sides = (_enrollments(spark, base_dir).select("student", F.lit("enrollments").alias("side"))
             .unionByName(_majors(spark, base_dir).select("student", F.lit("majors").alias("side"))))
    seen = sides.groupBy("student").agg(F.min("side").alias("first"), F.max("side").alias("last"))
    return seen.where(F.col("first") == F.col("last")).select("student", F.col("first").alias("side"))


def course_major_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course and major: distinct enrolled students who declare that major."""
    e = (_enrollments(spark, base_dir).where(F.col("student").isNotNull() & F.col("course").isNotNull())
         .select("student", "course").distinct())
    m = _majors(spark, base_dir).where(F.col("major").isNotNull()).select("student", "major").distinct()
    # Both sides are distinct pairs, so each joined row is a distinct (student, course, major).
    return e.join(m, "student").groupBy("course", "major").agg(F.count(F.lit(1)).alias("n_students"))


def enrollment_keys_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bag of student keys and the bag of course values, as counts per item."""
    e = _enrollments(spark, base_dir)
    parts = e.select(F.explode(F.array(
        F.struct(F.lit("key").alias("part"), F.col("student").alias("item")),
        F.struct(F.lit("value").alias("part"), F.col("course").cast("string").alias("item")))).alias("p"))
    return parts.groupBy(F.col("p.part").alias("part"), F.col("p.item").alias("item")).agg(
        F.count(F.lit(1)).alias("n"))


def exam_timetable(spark: SparkSession, base_dir: str) -> DataFrame:
    """A slot for every course's exam, such that no student has two exams at once.

    No exam could move to an earlier slot. ``n_conflicts`` counts the courses
    that share a student with this one.
    """
    taken = materialize(_enrollments(spark, base_dir).dropna().select("student", "course").distinct())
    pairs = pairs_within(taken, "student", "course").distinct()
    way = lambda a, b: F.struct(F.col(a).alias("item"), F.col(b).alias("other"))
    conflicts = materialize(pairs.select(F.inline(F.array(way("first", "second"), way("second", "first")))))
    courses = taken.groupBy("course").agg(F.count("*").alias("n_students"))
    counts = conflicts.groupBy(F.col("item").alias("course")).agg(F.count("*").alias("n_conflicts"))
    slots = assign_slots(conflicts).withColumnRenamed("item", "course")
    return (courses.join(counts, "course", "left").join(slots, "course", "left")
            .select("course", F.coalesce("slot", F.lit(1)).alias("slot"), "n_students", F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts")))
