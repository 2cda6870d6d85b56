"""Jobs whose result has several right forms, checked by what every right result has in common."""

import os
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyflow.operators.pairs import pairs_within
from keyflow.operators.slots import assign_slots
from keyflow.operators.sweeps import sum_of_larger
from keyflow.plans import apps, enrollments, words
from tests.oracle import assert_matches_sql, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommended_apps_have_the_highest_scores(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    scores = defaultdict(dict)
    for device, app, score in duck_rows(base, apps.APP_SCORES_SQL)[1]:
        scores[device][app] = score
    found = defaultdict(list)
    for row in apps.recommend_apps(spark, base).orderBy("dev_id", "rank").collect():
        found[row["dev_id"]].append(row)
    assert found.keys() == scores.keys()
    for device, rows in found.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(scores[device])) + 1))
        assert len({r["app"] for r in rows}) == len(rows)
        best = sorted(scores[device].values(), reverse=True)
        assert [r["score"] for r in rows] == pytest.approx(best[:10])
        assert [scores[device][r["app"]] for r in rows] == pytest.approx(best[:10])


def test_scores_do_not_depend_on_how_devices_and_apps_are_dealt(spark):
    owned = [(f"d{d}", a) for d in range(60) for a in range(30) if (d * a + d) % 7 < 3]
    table = spark.createDataFrame(owned, "device string, app long")
    whole = apps.score_apps(table, 2)
    parts = apps.score_apps(table, 2, device_pairs=100, likeness_pairs=50)
    key = lambda r: (r["device"], r["rank"])
    one, many = (sorted(rows.collect(), key=key) for rows in (whole, parts))
    assert [key(r) for r in one] == [key(r) for r in many]
    assert [r["score"] for r in one] == pytest.approx([r["score"] for r in many])
    assert not {(r["device"], r["app"]) for r in many} & set(owned)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_student_has_two_exams_at_once(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    table = enrollments.exam_timetable(spark, base)
    assert table.columns == ["course", "slot", "n_students", "n_conflicts"]
    assert_matches_sql(table.drop("slot"), base, enrollments.COURSE_CONFLICTS_SQL)
    slot = {r["course"]: r["slot"] for r in table.collect()}
    courses = defaultdict(set)
    for student, course in duck_rows(base, "SELECT student, course FROM enrollments WHERE student IS NOT NULL AND course IS NOT NULL")[1]:
        courses[student].add(course)
    check_slots(slot, {pair for taken in courses.values() for pair in combinations(sorted(taken), 2)})


def check_slots(slot, conflicts):
    near = defaultdict(set)
    for a, b in conflicts:
        assert slot[a] != slot[b]
        near[a].add(slot[b])
        near[b].add(slot[a])
    assert all(set(range(1, s)) <= near[item] for item, s in slot.items())


def test_slots_do_not_depend_on_one_block(spark):
    conflicts = {(a, b) for a, b in combinations(range(40), 2) if (a * b + a + b) % 3 == 0}
    both = spark.createDataFrame([*conflicts, *((b, a) for a, b in conflicts)], "item int, other int")
    found = [dict(map(tuple, assign_slots(both, n).collect())) for n in (7, 1000)]
    assert found[0] == found[1]
    check_slots(found[0], conflicts)


def test_large_groups_are_paired_in_blocks(spark):
    rows = [("a", i) for i in range(50)] + [("b", 1), ("b", 2), ("c", 1), ("d", None), (None, 1), (None, 2)]
    members = spark.createDataFrame(rows, "owner string, item int")
    want = Counter([*combinations(range(50), 2), (1, 2)])
    for block_items in (8, 1000):
        assert Counter(map(tuple, pairs_within(members, "owner", "item", block_items).collect())) == want


def test_sum_of_larger_values(spark):
    values = [5, 5, -3, 0, 9, 2, 2, 2, -3]
    found = sum_of_larger(spark.createDataFrame([(v,) for v in values], "v long"), "v", "above").collect()
    assert sorted(map(tuple, found)) == [(v, sum(x for x in values if x > v)) for v in sorted(set(values))]


def plain_spellings(lines, merge):
    found = defaultdict(Counter)
    for line in lines:
        line = unicodedata.normalize("NFC", line or "")
        for word in "".join(c if unicodedata.category(c)[0] == "L" else " " for c in line).split(" "):
            if word:
                found[merge(word)][word] += 1
    return {word: (sum(n.values()), min(n, key=lambda s: (-n[s], s)), sorted(n)) for word, n in found.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spellings_merge_as_in_plain_python(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    lines = [v for v, in duck_rows(base, "SELECT value FROM text_lines")[1]]
    found = {r["word"]: (r["n"], r["usual"], r["spellings"]) for r in words.merge_word_spellings(spark, base).collect()}
    assert found == plain_spellings(lines, words.without_accents)


def test_spellings_merge_by_the_callers_function(spark):
    # Made up for the test: combining accents, a sharp s, full-width letters and signs that end in an accent.
    lines = ["Café café CAFE", "Straße STRASSE", "Ａbc≠abc", "x²y Å", "", None]
    table = spark.createDataFrame([(v,) for v in lines], "value string")
    for merge in (words.without_accents, lambda word: word[0]):
        found = {r["word"]: (r["n"], r["usual"], r["spellings"]) for r in words.merge_spellings(table, "value", merge).collect()}
        assert found == plain_spellings(lines, merge)
    assert words.merge_spellings(table.where(F.lit(False)), "value", str.lower).count() == 0
