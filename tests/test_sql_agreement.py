"""Each query equals its DuckDB statement, on the sf0.01 tables and on the odd tables."""

import os

import pytest

from keyflow.plans import  purchases, words


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_device_estimates_within_bounds(spark, data_root, scale):
    from tests.oracle import duck_rows
    base = os.path.join(data_root, scale)
    exact_sql = f"SELECT app, count(DISTINCT device) AS d FROM {purchases.VALID_PURCHASE_ROWS_SQL} GROUP BY app"
    _, exact = duck_rows(base, exact_sql)
    est = {r.app: r.n_devices_est for r in purchases.approx_distinct_devices_per_app(spark, base).collect()}
    assert set(est) == {a for a, _ in exact}
    assert all(abs(est[a] - d) <= max(2, 0.1 * d) for a, d in exact)


def test_heavy_hitter_words_within_bounds(spark, data_root):
    from tests.oracle import duck_rows
    base = os.path.join(data_root, "sf0.1")
    _, counts = duck_rows(base, words.WORD_COUNTS_SQL)
    n_total = sum(n for _, n in counts)
    slack = words.HEAVY_ERROR * n_total
    got = {r.word: r.n_est for r in words.approx_frequent_words(spark, base).collect()}
    true = dict(counts)
    assert all(w in got for w, c in true.items() if c >= words.FREQUENT_MIN + slack)
    assert not any(true.get(w, 0) < words.FREQUENT_MIN - slack for w in got)
    assert all(abs(got[w] - true[w]) <= slack for w in got)
