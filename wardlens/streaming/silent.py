"""Alerts for patients in hospital without a charge line for some time.

Admissions, charge lines and discharges are three streams.  The state of a stay holds its signs of life that are not yet
settled: the admission and each later charge.  A sign is settled once all three streams have been read past the end of the
allowed silence after it, so each gap alerts once, however the rows arrive.  The state of a stay goes when it has ended.

Stays are dealt into ``GROUPS`` groups by a hash of their id.  A group keeps its stays in one state and handles them together,
since a call and a state per stay would cost far more than the comparison of its few times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardlens.sources import Tables, work_dir
from wardlens.streaming.common import move_clock, read_change_stream, run_available, table_stream_source, utc, watched

TIMES = {"inpatient_admissions": "admitted_at", "inpatient_billing": "charged_at", "discharges": "discharged_at"}
HOUR = 3_600_000_000
#: A stored state is only found again under the same number.
GROUPS = 4096
#: Stands for an unknown time or department.
NONE = 2**63 - 1
STAY = ["admission_id", "admitted", "department", "ended"]
SIGN = ["admission_id", "sign"]


def _watch(silence: int) -> Callable:
    """The step of one group of stays; all times are microseconds."""

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = state.get if state.exists else [[]] * 6
        stays = pd.DataFrame(dict(zip(STAY, kept[:4], strict=True)), dtype="int64")
        signs = pd.DataFrame(dict(zip(SIGN, kept[4:], strict=True)), dtype="int64")
        if not state.hasTimedOut:
            rows = pd.concat(frames)
            stays = pd.concat([stays, rows[STAY]]).groupby("admission_id", as_index=False).min()
            signs = pd.concat([signs, rows.loc[rows["sign"] < NONE, SIGN]]).drop_duplicates().sort_values(SIGN)
        read = state.getCurrentWatermarkMs() * 1000
        ids, admitted, department, ended = (stays[c].to_numpy() for c in STAY)
        stay, sign = np.searchsorted(ids, signs["admission_id"]), signs["sign"].to_numpy()
        due = sign + silence
        settled = due < read
        followed = np.append((stay[1:] == stay[:-1]) & (sign[1:] <= due[:-1]), False)[: len(sign)]
        silent = settled & ~followed & (admitted[stay] <= sign) & (ended[stay] > due)

        ends_later = (ended >= read) & (ended < NONE)
        needed = ends_later | ((admitted < NONE) & (ended == NONE))
        needed[stay[~settled]] = True
        if needed.any():
            state.update(tuple(c.tolist() for c in (*stays[needed].to_numpy().T, *signs[~settled].to_numpy().T)))
            timers = np.append(due[~settled], ended[ends_later])
            if len(timers):
                state.setTimeoutTimestamp(int(timers.min()) // 1000 + 1)
        elif state.exists:
            state.remove()
        if silent.any():
            of = stay[silent]
            yield pd.DataFrame({"admission_id": ids[of], "micros": sign[silent], "department": department[of]})

    return step


def silent_stays(streams: dict[str, DataFrame], clock: str, hours: int = 48) -> DataFrame:
    """(admission_id, silent_since, department_id) for every sign of life that nothing follows for ``hours`` hours."""
    events = None
    for table, time in TIMES.items():
        first = table == "inpatient_admissions"
        rows = streams[table].select(
            F.col("id" if first else "admission_id").alias("admission_id"), utc(F.col(time)).alias("at"),
            (F.col("department_id") if first else F.lit(None)).cast("long").alias("department"),
        )
        micros = F.unix_micros("at")
        rows = rows.withColumns({
            "admitted": micros if first else F.lit(None).cast("long"),
            "ended": micros if table == "discharges" else F.lit(None).cast("long"),
            "sign": F.lit(None).cast("long") if table == "discharges" else micros,
        })
        rows = watched(rows, "at", "admission_id", clock)
        events = rows if events is None else events.unionByName(rows)
    # Rows of the clock have no times but ``at``, so they add nothing to a stay.
    known = events.where("admission_id IS NOT NULL").select(
        F.pmod(F.hash("admission_id"), F.lit(GROUPS)).alias("stays"), "at", "admission_id",
        *[F.coalesce(c, F.lit(NONE)).alias(c) for c in ("admitted", "department", "ended", "sign")],
    )
    alerts = known.groupBy("stays").applyInPandasWithState(
        _watch(hours * HOUR), "admission_id long, micros long, department long",
        ", ".join(f"{c} array<long>" for c in (*STAY, "waiting_id", "waiting")), "append", GroupStateTimeout.EventTimeTimeout,
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = epoch + F.make_dt_interval(secs=(F.col("micros") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return alerts.select("admission_id", since.alias("silent_since"), F.nullif("department", F.lit(NONE)).alias("department_id"))


def start_silent_stays(
    spark: SparkSession, sources: dict[str, tuple[str, str]], base: str, hours: int = 48, max_files_per_trigger: int | None = None
):
    """Append alerts to ``<base>/alerts`` as they fall due; ``sources`` has the folder and file pattern of each table."""
    move_clock(spark, f"{base}/clock")
    streams = {t: read_change_stream(spark, s[0], t, max_files_per_trigger, s[1]) for t, s in sources.items()}
    return (
        silent_stays(streams, f"{base}/clock", hours).writeStream.format("parquet").option("path", f"{base}/alerts")
        .option("checkpointLocation", f"{base}/checkpoint").outputMode("append").trigger(availableNow=True).start()
    )


def stream_silent_stays_job(spark: SparkSession, root: str, state: str | None = None, hours: int = 48) -> DataFrame:
    """Alert for stays without a charge for ``hours`` hours.

    With a ``state`` folder the job goes on from its last run, and open gaps wait for the next one.  Without it, the tables
    are read to their end, and gaps that fall due by the latest time in them are reported.
    """
    base = state or work_dir(spark, "stream_silent_stays")
    sources = {t: table_stream_source(spark, root, t) for t in TIMES}
    run_available(start_silent_stays(spark, sources, base, hours))
    alerts = lambda: spark.read.parquet(f"{base}/alerts")
    if state:
        return alerts()
    tables = Tables(spark, root)
    latest = [tables[t].select(F.max(time).alias("at")) for t, time in TIMES.items()]
    latest = latest[0].unionAll(latest[1]).unionAll(latest[2]).agg(F.max("at")).first()[0]
    if latest is None:
        return alerts()
    # The watermark stays an hour behind the clock, and a gap is settled when it has passed the gap's end.
    move_clock(spark, f"{base}/clock", f"{latest + dt.timedelta(hours=1, seconds=1)}Z")
    run_available(start_silent_stays(spark, sources, base, hours))
    return alerts().where(F.col("silent_since") <= F.lit(latest - dt.timedelta(hours=hours)).cast("timestamp_ntz"))


SILENT_STAYS_SQL = """
WITH a AS (SELECT DISTINCT id, department_id, admitted_at FROM inpatient_admissions),
e AS (SELECT admission_id AS id, min(discharged_at) AS left_at FROM discharges GROUP BY 1),
s AS (SELECT id, admitted_at AS alive FROM a
      UNION SELECT a.id, charged_at FROM a JOIN inpatient_billing b ON b.admission_id = a.id AND charged_at > admitted_at),
n AS (SELECT id, alive, lead(alive) OVER (PARTITION BY id ORDER BY alive) AS following FROM s),
t AS (SELECT greatest((SELECT max(admitted_at) FROM inpatient_admissions), (SELECT max(charged_at) FROM inpatient_billing),
                      (SELECT max(discharged_at) FROM discharges)) AS latest)
SELECT id AS admission_id, alive AS silent_since, department_id
FROM n JOIN a USING (id) LEFT JOIN e USING (id), t
WHERE (left_at IS NULL OR left_at > alive + INTERVAL 48 HOUR) AND (following IS NULL OR following > alive + INTERVAL 48 HOUR)
  AND alive + INTERVAL 48 HOUR <= latest
"""
