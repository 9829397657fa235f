"""Medicine supply and bed use against plain loops over the same rows, which are made up for these tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from wardlens.plans import stays, supply

DAY = dt.date(2024, 12, 1)
MEDICINES = "id long"
PURCHASES = "id long, medicine_id long, quantity int, amount decimal(14,2), received_on date, batch_no string, stock_qty int, expiry_date date"
LINES = "id long, medicine_id long, quantity int, amount decimal(14,2), prescribed_at timestamp"


def rounded(value, places):
    value = Fraction(value)
    return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def maybe(rng, value, chance=0.1):
    return None if rng.random() < chance else value


@pytest.fixture(scope="module")
def rows():
    """Purchases and prescribed lines of five medicines, one of them with most rows; a few rows appear twice."""
    rng = random.Random(4)
    medicine = lambda: maybe(rng, rng.choice([1, 1, 1, 1, 2, 3, 9]))
    after = lambda n: DAY + dt.timedelta(days=rng.randrange(n))
    purchases = [
        (i, medicine(), maybe(rng, rng.randrange(-5, 900)), maybe(rng, Decimal(rng.randrange(-50, 9000)) / 100), maybe(rng, after(60)),
         maybe(rng, "lot", 0.4), maybe(rng, rng.randrange(-3, 40)), maybe(rng, after(70)))
        for i in range(90)
    ]
    lines = [
        (i, medicine(), maybe(rng, rng.randrange(-2, 90)), maybe(rng, Decimal(rng.randrange(9000)) / 100),
         dt.datetime.combine(after(70), dt.time(rng.randrange(24))))
        for i in range(400)
    ]
    return purchases + purchases[:5], lines + lines[:9]


@pytest.fixture(scope="module")
def tables(spark, rows):
    return spark.createDataFrame(rows[0], PURCHASES), spark.createDataFrame(rows[1], LINES)


def test_stock_is_used_in_order_of_expiry(spark, rows, tables):
    today = DAY + dt.timedelta(days=30)
    medicines = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], MEDICINES)
    for r in supply.drug_stock_cover(medicines, *tables, str(today)).collect():
        used = sum(max(q or 0, 0) for _, m, q, _, at in set(rows[1]) if m == r.medicine_id and 0 <= (today - at.date()).days < 90)
        lots = [[e or dt.date.max, max(s or 0, 0)] for _, m, _, _, _, b, s, e in set(rows[0]) if m == r.medicine_id and b and (not e or e > today)]
        lots.sort()
        stock, expired = sum(s for _, s in lots), Fraction(0)
        for days in range(1, 100):
            need = Fraction(used, 90)
            for lot in lots:
                taken = min(need, lot[1])
                lot[1], need = lot[1] - taken, need - taken
            expired += sum(s for e, s in lots if e == today + dt.timedelta(days=days))
            lots = [lot for lot in lots if lot[0] > today + dt.timedelta(days=days)]
        cover = rounded(Fraction(stock * 90, used), 1) if used else None
        assert tuple(r) == (r.medicine_id, used, stock, cover, rounded(expired, 2))


def test_unused_stock_of_two_batches(spark):
    lots = [(1, 7, 1, None, None, "a", 100, dt.date(2024, 12, 11)), (2, 7, 1, None, None, "b", 30, dt.date(2024, 12, 13))]
    lines = spark.createDataFrame([(1, 7, 450, None, dt.datetime(2024, 12, 1))], LINES)
    found = supply.drug_stock_cover(spark.createDataFrame([(7,)], MEDICINES), spark.createDataFrame(lots, PURCHASES), lines, "2024-12-01")
    assert found.first().will_expire == Decimal("70.00")


def test_last_price_before_a_prescription(rows, tables):
    bought = [p for p in set(rows[0]) if p[1] and p[4] and (p[2] or 0) > 0 and (p[3] or 0) > 0]
    got = {r.id: tuple(r)[1:] for r in supply.prescription_cost_asof(tables[1], tables[0]).collect()}
    assert len(got) == len(set(rows[1]))
    for i, medicine, quantity, amount, at in rows[1]:
        last = max((p for p in bought if p[1] == medicine and p[4] <= at.date()), key=lambda p: (p[4], p[0]), default=None)
        cost = rounded(Fraction(quantity) * Fraction(last[3]) / last[2], 2) if last and quantity is not None else None
        margin = None if cost is None or amount is None else amount - cost
        assert got[i] == (medicine, last and last[0], cost, margin)


def test_units_leave_in_the_order_they_came(rows, tables, monkeypatch):
    monkeypatch.setattr(supply, "UNITS_PER_BLOCK", 70)
    stock, expected = defaultdict(list), defaultdict(int)
    for p in sorted((p for p in set(rows[0]) if p[1] and p[4] and (p[2] or 0) > 0), key=lambda p: (p[4], p[0])):
        stock[p[1]] += [p[0]] * p[2]
    for i, medicine, quantity, _, _ in sorted((x for x in set(rows[1]) if x[1] and (x[2] or 0) > 0), key=lambda x: (x[4], x[0])):
        for _ in range(quantity):
            expected[i, stock[medicine].pop(0) if stock[medicine] else None, medicine] += 1
    got = supply.purchase_lot_usage(*tables).collect()
    assert {tuple(r)[:3]: r.units for r in got} == expected and len(got) == len(expected)


def test_double_bookings(spark):
    rng = random.Random(8)
    start = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * rng.randrange(150))
    rows = []
    for i in range(250):
        begun = start()
        end = maybe(rng, begun + dt.timedelta(hours=12 * rng.randrange(-1, 60)), 0.05)
        rows.append((i, rng.randrange(120), maybe(rng, rng.choice([1, 1, 1, 2]), 0.05), maybe(rng, rng.choice([1, 2]), 0.05), begun, end))
    schema = "id long, admission_id long, ward_id long, bed_no int, start_time timestamp, end_time timestamp"
    expected = {}
    for i, admission, ward, bed, begun, end in rows:
        others = {a for _, a, w, b, s, e in rows if (w, b) == (ward, bed) and a != admission and s <= begun and (not e or e > begun)}
        if ward and bed and (not end or end > begun) and others:
            expected[i] = (admission, ward, bed, begun, len(others), min(others))
    got = stays.bed_double_bookings(spark.createDataFrame([*rows, *rows[:20]], schema)).collect()
    assert {r.id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert stays.bed_double_bookings(spark.createDataFrame([], schema)).count() == 0


def test_survival_counts_patients_who_are_still_there(spark):
    """Lengths of 2, 3 (still there) and 5 days; a later admission, one that never had a department, a negative length."""
    at = lambda day: dt.datetime(2024, 1, day, 20)
    admissions = [(1, 5, at(1)), (1, 5, at(1)), (2, 5, at(7)), (3, 5, at(2)), (4, 5, at(20)), (5, None, at(9)), (6, 5, at(9))]
    discharges = [(1, at(3)), (1, at(4)), (3, at(7)), (5, at(9)), (6, at(8)), (77, at(1))]
    found = stays.length_of_stay_survival(
        spark.createDataFrame(admissions, "id long, department_id long, admitted_at timestamp"),
        spark.createDataFrame(discharges, "admission_id long, discharged_at timestamp"),
        "2024-01-10",
    ).collect()
    got = {(r.department_id, r.days): (r.at_risk, r.discharged, round(r.still_in, 4)) for r in found}
    assert got == {(5, 2): (3, 1, 0.6667), (5, 5): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}
