"""Episodes, repeated examinations, pathways and the research release against plain loops; all rows are made up for these tests."""

import datetime as dt
import itertools
import json
import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

from wardlens.plans import courses, release

START = dt.datetime(2024, 1, 1)


def maybe(rng, value, chance=0.1):
    return None if rng.random() < chance else value


def test_episodes_follow_the_latest_end(spark):
    rng = random.Random(3)
    when = lambda: START + dt.timedelta(hours=rng.randrange(24 * 700))
    patient = lambda: maybe(rng, rng.choice([1, 1, 2, 3, 4, 9]))
    visits = [(i, patient(), when().date()) for i in range(60)]
    bills = [(i, maybe(rng, rng.randrange(70)), Decimal(rng.randrange(9999)) / 100, status, when())
             for i in range(90) for status in rng.sample(["已收费", "已退费"], 2)]
    stays = [(i, patient(), when()) for i in range(15)]
    left = [(rng.randrange(15), when()) for _ in range(20)] + [(i, when()) for i in range(13)]
    charges = [(i, rng.randrange(17), Decimal(rng.randrange(-99, 9999)) / 100) for i in range(80)]
    person = {1: 1, 2: 1, 3: 3, 4: 4}

    contacts, current = defaultdict(list), {}
    for b in sorted(bills, key=lambda b: b[4]):
        current[b[0]] = b
    for i, p, day in visits:
        contacts[person.get(p, p)].append((day, day, 1, 0, sum(b[2] for b in current.values() if b[1] == i and b[3] == "已收费")))
    for i, p, at in stays:
        end = min((e for a, e in left if a == i), default=dt.datetime.max).date()
        contacts[person.get(p, p)].append((at.date(), max(end, at.date()), 0, 1, sum(c[2] for c in charges if c[1] == i)))
    contacts.pop(None, None)
    expected = set()
    for p, found in contacts.items():
        episodes = []
        for c in sorted(found):
            if not episodes or (c[0] - max(x[1] for x in found if x in episodes[-1])).days > 30:
                episodes.append([])
            episodes[-1].append(c)
        for e in episodes:
            end = max(c[1] for c in e)
            expected.add((p, e[0][0], None if end == dt.date.max else end, *(sum(c[i] for c in e) for i in (2, 3, 4))))

    frame = spark.createDataFrame
    found = courses.visit_contacts(
        frame(visits + visits[:9], "id long, patient_id long, reg_date date"),
        frame(bills + bills[:9], "id long, registration_id long, total_amount decimal(14,2), status string, updated_at timestamp"),
    ).unionByName(courses.stay_contacts(
        frame(stays + stays[:3], "id long, patient_id long, admitted_at timestamp"),
        frame(left, "admission_id long, discharged_at timestamp"),
        frame(charges + charges[:9], "id long, admission_id long, amount decimal(14,2)"),
    ))
    got = courses.care_episodes(found, frame(list(person.items()), "patient_id long, person_id long")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_examinations_repeated_within_two_weeks(spark):
    rng = random.Random(5)
    exams = [
        (i, rng.randrange(12), rng.choice(["CT", "ct ", "　Ct", "MRI"]), maybe(rng, rng.randrange(3)), maybe(rng, rng.randrange(2)),
         Decimal(i), START + dt.timedelta(hours=12 * rng.randrange(700)))
        for i in range(200)
    ]
    patients = {i: maybe(rng, i % 4, 0.2) for i in range(10)}
    expected, last = {}, {}
    for i, reg, kind, department, abnormal, cost, at in sorted(exams, key=lambda e: (e[6], e[0])):
        patient = patients.get(reg)
        if patient is None:
            continue
        before = last.get((patient, kind.strip().lower()))
        if before and at - before[6] <= dt.timedelta(days=14):
            same = None if None in (department, before[3]) else department == before[3]
            expected[i] = (patient, before[0], before[4], same, cost)
        last[patient, kind.strip().lower()] = (i, reg, kind, department, abnormal, cost, at)
    schema = "id long, registration_id long, exam_type string, department_id long, is_abnormal int, exam_cost decimal(14,2), exam_time timestamp_ntz"
    registrations = spark.createDataFrame([*patients.items(), (1, patients[1])], "id long, patient_id long")
    got = courses.repeat_examinations(spark.createDataFrame(exams + exams[:20], schema), registrations).collect()
    assert {r.id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_pathways_need_later_dates(spark):
    rng = random.Random(6)
    visits = [(maybe(rng, rng.randrange(20)), maybe(rng, rng.randrange(4)), START.date() + dt.timedelta(days=rng.randrange(12))) for _ in range(110)]
    dates = defaultdict(lambda: defaultdict(set))
    for patient, department, day in visits:
        if patient is not None and department is not None:
            dates[patient][day].add(department)
    counts = defaultdict(int)
    for days in dates.values():
        sets = [days[d] for d in sorted(days)]
        chosen = (c for n in range(1, len(sets) + 1) for c in itertools.combinations(sets, n))
        for path in {p for c in chosen for p in itertools.product(*c)}:
            counts[path] += 1
    table = spark.createDataFrame(visits + visits[:9], "patient_id long, department_id long, reg_date date")
    got = courses.department_pathways(table, 0.15).collect()
    assert {tuple(r.pathway): r.patients for r in got} == {p: n for p, n in counts.items() if 100 * n >= 15 * len(dates)}
    assert all(r.length == len(r.pathway) and r.support == r.patients / len(dates) for r in got)
    assert max(r.length for r in got) > 2
    assert courses.department_pathways(table.limit(0)).count() == 0


def test_released_stays_hide_among_others(spark, tmp_path):
    rng = random.Random(7)
    patients = [(i, maybe(rng, rng.choice("MF")), maybe(rng, dt.date(1950 + rng.randrange(50), 1 + rng.randrange(12), 1 + rng.randrange(28)))) for i in range(150)]
    stays = [(i, rng.randrange(160), maybe(rng, rng.choice([1, 1, 1, 2, 3])), "稳定", START + dt.timedelta(hours=rng.randrange(9000))) for i in range(400)]
    left = [(i, at + dt.timedelta(hours=rng.randrange(300))) for i, _, _, _, at in stays[:350]]
    frame = spark.createDataFrame
    marked = release.stays_to_release(
        frame(patients, "id long, gender string, birth_date date"),
        frame([(i, i - i % 2) for i in range(150)], "patient_id long, person_id long"),
        frame(stays + stays[:20], "id long, patient_id long, department_id long, patient_condition string, admitted_at timestamp"),
        frame(left, "admission_id long, discharged_at timestamp"),
    )
    rows = release.research_release(marked, "made-up secret", f"{tmp_path}/a").collect()
    again = release.research_release(marked, "made-up secret", f"{tmp_path}/b").collect()
    other = release.research_release(marked, "another one", f"{tmp_path}/c").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert not {r.person_code for r in rows} & {r.person_code for r in other}

    born = {i: (gender, day) for i, gender, day in patients}
    looks = []
    for _, patient, department, _, at in stays:
        if patient in born:
            gender, day = born[patient]
            age = day and at.year - day.year - ((at.month, at.day) < (day.month, day.day))
            looks.append((gender, None if age is None else age // 10 * 10, department, patient // 2))
    persons = lambda rows, look: len({r[3] for r in rows if r[:3] == look})
    blurred = [(g, a, d if persons(looks, (g, a, d)) >= 5 else None, p) for g, a, d, p in looks]
    kept = [r[:3] for r in blurred if persons(blurred, r[:3]) >= 5]
    assert sorted(map(str, kept)) == sorted(str((r.gender, r.age_band, r.department_id)) for r in rows)
    report = json.loads(next(p for p in Path(f"{tmp_path}/a/report").glob("*.json") if p.stat().st_size).read_text())
    assert report["stays"] == len(looks) and report["left_out"] == len(looks) - len(kept) > 0 and report["lost_department"] > 0


def test_one_shift_for_all_stays_of_a_person(spark, tmp_path):
    """Ten persons alike with two stays each, ten days apart."""
    frame = spark.createDataFrame
    stays = [(2 * i + j, i, 1, "稳定", START + dt.timedelta(days=10 * j)) for i in range(10) for j in range(2)]
    marked = release.stays_to_release(
        frame([(i, "F", dt.date(1980, 6, 1)) for i in range(10)], "id long, gender string, birth_date date"),
        frame([(i, i) for i in range(10)], "patient_id long, person_id long"),
        frame(stays, "id long, patient_id long, department_id long, patient_condition string, admitted_at timestamp"),
        frame([(0, START)], "admission_id long, discharged_at timestamp"),
    )
    days = defaultdict(list)
    for r in release.research_release(marked, "made-up secret", f"{tmp_path}/a").collect():
        days[r.person_code].append(r.admitted_on)
    assert len(days) == 10
    for found in days.values():
        assert max(found) - min(found) == dt.timedelta(days=10)
        assert 0 < abs((min(found) - START.date()).days) <= 180
