"""Analyses checked against brute force, error bounds and held-out quality."""

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from wardlens.plans import outpatient, pharmacy, procedures
from wardlens.sources import Tables


def baskets(root):
    rows = duck(root).execute(
        "SELECT prescription_id, list(DISTINCT medicine_id) FROM "
        "(SELECT DISTINCT id, prescription_id, medicine_id FROM prescription_items WHERE medicine_id IS NOT NULL) GROUP BY 1"
    ).fetchall()
    return [set(items) for _, items in rows]


@pytest.mark.parametrize("min_count", [20, 3])
def test_pairs_match_brute_force(spark, sf001, min_count):
    carts = baskets(sf001)
    counts = Counter(p for b in carts for p in itertools.combinations(sorted(b), 2))
    want = {p: c for p, c in counts.items() if c >= min_count}
    got = {(r.medicine_a, r.medicine_b): r for r in pharmacy.co_prescribed_pairs(Tables(spark, sf001).prescription_items, min_count).collect()}
    assert set(got) == set(want)
    for p, r in got.items():
        assert r.prescriptions == want[p] and math.isclose(r.support, want[p] / len(carts))


def test_frequent_sets_match_brute_force(spark, sf001):
    carts = baskets(sf001)
    n = len(carts)
    need = 0.002 * n
    want = {}
    level = {frozenset([i]) for b in carts for i in b}
    while level:
        counted = {s: sum(1 for b in carts if s <= b) for s in level}
        kept = {s: c for s, c in counted.items() if c >= need}
        want.update(kept)
        level = {a | b for a in kept for b in kept if len(a | b) == len(a) + 1}
    got = {tuple(r.medicines): r for r in pharmacy.frequent_drug_sets(Tables(spark, sf001).prescription_items).collect()}
    assert set(got) == {tuple(sorted(s)) for s in want}
    for s, c in want.items():
        r = got[tuple(sorted(s))]
        assert r.baskets == c and r.size == len(s) and math.isclose(r.support, c / n)


def test_distinct_patient_estimates_within_bound(spark, sf001):
    exact = {
        (d, m): c
        for d, m, c in duck(sf001).execute(
            "SELECT department_id, CAST(date_trunc('month', reg_date) AS DATE), count(DISTINCT patient_id) "
            "FROM outpatient_registrations GROUP BY 1, 2"
        ).fetchall()
    }
    got = outpatient.approx_distinct_patients(Tables(spark, sf001).outpatient_registrations).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.department_id, r.reg_month)]
        assert abs(r.patients_est - e) <= max(0.05 * e, 2)


def test_top_medicines_within_bound(spark, sf001):
    counts = dict(duck(sf001).execute(
        "SELECT medicine_id, count(*) FROM (SELECT DISTINCT id, medicine_id FROM prescription_items "
        "WHERE medicine_id IS NOT NULL) GROUP BY 1"
    ).fetchall())
    total = sum(counts.values())
    got = pharmacy.approx_top_medicines(Tables(spark, sf001).prescription_items).collect()
    assert len(got) == min(20, len(counts)) and len({r.medicine_id for r in got}) == len(got)
    twentieth = sorted(counts.values(), reverse=True)[19]
    for r in got:
        assert abs(r.lines_est - counts[r.medicine_id]) <= 0.005 * total
    for m, c in counts.items():
        if c > twentieth + 0.01 * total:
            assert m in {r.medicine_id for r in got}


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    ranked = sorted((s, y) for s, y in zip(scores, labels))
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mean_rank = (i + 1 + j) / 2
        rank_sum += mean_rank * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_abnormal_model_quality_on_held_out_year(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Tables(spark, root)
    scored = procedures.predict_exam_abnormal(t.examinations)
    truth = t.examinations.where(F.year("exam_time") == 2024).select("id", "is_abnormal").dropDuplicates(["id"])
    rows = scored.join(truth, "id").where(F.col("is_abnormal").isNotNull()).collect()
    assert len(rows) >= 2000
    p = [r.p_abnormal for r in rows]
    y = [r.is_abnormal == 1 for r in rows]
    assert all(0.0 <= v <= 1.0 for v in p)
    assert auc(p, y) >= 0.60
    assert abs(sum(p) / len(p) - sum(y) / len(y)) <= 0.03
    assert scored.count() == truth.count()


def test_forecast_covers_every_department_for_four_weeks(spark, sf001):
    from wardlens.plans import analytics

    f = analytics.forecast_daily_registrations(Tables(spark, sf001).outpatient_registrations).collect()
    per_dept = defaultdict(set)
    for r in f:
        per_dept[r.department_id].add(r.forecast_date)
        assert r.lower <= r.registrations_forecast <= r.upper
    assert per_dept and all(len(d) == 28 for d in per_dept.values())


def brute_pairs(carts, min_count):
    counts = Counter(p for b in carts for p in itertools.combinations(sorted(b), 2))
    return {p: c for p, c in counts.items() if c >= min_count}


@pytest.mark.parametrize("hot_baskets, min_count", [(0, 3), (2, 3), (4, 3)])
def test_pairs_with_large_baskets_match_brute_force(spark, hot_baskets, min_count):
    from wardlens.operators.baskets import pair_support

    # Made-up baskets: many small ones, plus a few very large ones.
    carts = [{i % 7, (i * 3) % 11 + 20, (i * 5) % 13 + 40} for i in range(300)]
    carts += [set(range(0, 60, 1 + h)) for h in range(hot_baskets)]
    rows = [(b, m) for b, cart in enumerate(carts) for m in cart]
    items = spark.createDataFrame(rows, "prescription_id long, medicine_id long")
    want = brute_pairs(carts, min_count)
    got = {(r.item_a, r.item_b): r.baskets for r in pair_support(items, min_count).collect()}
    assert got == want


def brute_sets(carts, need):
    want = {}
    level = {frozenset([i]) for b in carts for i in b}
    while level:
        counted = {s: sum(1 for b in carts if s <= b) for s in level}
        kept = {s: c for s, c in counted.items() if c >= need}
        want.update(kept)
        level = {a | b for a in kept for b in kept if len(a | b) == len(a) + 1}
    return {tuple(sorted(s)): c for s, c in want.items()}


@pytest.mark.parametrize("hot_baskets", [0, 2, 6])
def test_frequent_sets_with_large_baskets_match_brute_force(spark, hot_baskets):
    from wardlens.operators.baskets import frequent_sets

    # Made-up baskets: many small ones, plus a few very large ones.
    carts = [{i % 7, (i * 3) % 11 + 20, (i * 5) % 13 + 40} for i in range(200)]
    carts += [set(range(0, 60, 1 + h)) | {20, 40} for h in range(hot_baskets)]
    rows = [(b, m) for b, cart in enumerate(carts) for m in cart]
    items = spark.createDataFrame(rows, "prescription_id long, medicine_id long")
    share = 4 / len(carts)
    need = math.ceil(share * len(carts))
    got = {tuple(r.items): r.baskets for r in frequent_sets(items, share).collect()}
    assert got == brute_sets(carts, need)
