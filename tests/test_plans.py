"""Physical plans have the intended shape: shuffles, broadcasts, pushdown, no Python where not needed."""

import re
from keyflow.operators.sweeps import most_at_once
from keyflow.plans import enrollments, windowed, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cogroup_is_one_shuffle(spark, sf_small):
    plan = _plan(enrollments.enrollment_profile(spark, sf_small))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_sessions_shuffle_fragments_not_rows(spark, sf_small):
    plan = _plan(windowed.session_totals(spark, sf_small))
    scan_to_exchange = plan.split("Exchange hashpartitioning")[-1]
    assert "MapInArrow" in scan_to_exchange or "PythonMapInArrow" in scan_to_exchange


def test_words_are_counted_and_shuffled_once_for_their_weights(spark, sf_small):
    weights = words.document_word_weights(spark, sf_small)
    assert "ReusedExchange" in _final_plan(weights)


def test_instants_are_shuffled_without_their_peaks(spark):
    intervals = spark.range(9).selectExpr("id % 3 as k", "id as start_ms", "id + 4 as end_ms")
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = most_at_once(intervals, ["k"])._jdf.queryExecution().explainString(formatted)
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: (.*)", plan)
    assert ["peak" in columns for columns in shuffled] == [False, False, True, True]
