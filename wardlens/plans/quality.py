"""Quality reports: metric readings, satisfaction and status checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlens.functions import month_start, round_half_up
from wardlens.operators import one_per_id, report_order, severity_rank
from wardlens.plans.common import department_names
from wardlens.sources import Tables
from wardlens.vocabulary import (
    NOT_ASSESSED,
    SATISFACTION_KEYWORD,
    STATUS_BREACH,
    STATUS_NORMAL,
    STATUS_WARNING,
    STATUS_WATCH,
)

QUAL_SAT_ORDER = (("avg_satisfaction", "desc"),)


def qual_metric(readings: DataFrame, departments: DataFrame) -> DataFrame:
    """Every reading with its department name (NULL when unknown), newest first, most severe first.

    Within a date, NULL and unlisted statuses come first, then breach,
    warning, watch and normal.  The stored status is shown as entered.
    """
    r = one_per_id(
        readings.select(
            "id", "department_id", "metric_name", "metric_category", "metric_value", "unit", "target_value",
            "warning_value", "status", "period_type", "stat_date",
        )
    )
    rows = r.join(department_names(departments), "department_id", "left")
    out = rows.select(
        "department", "metric_name", "metric_category", "metric_value", "unit", "target_value", "warning_value",
        "status", "period_type", "stat_date",
    )
    return report_order(out, ("stat_date", "desc"), severity_rank(F.col("status")).asc())


def _mean6(c: str):
    x = F.col(c)
    return round_half_up(F.try_divide(F.sum(x), F.count(x).cast(DecimalType(20, 0))), 6)


def _satisfaction(readings: DataFrame, departments: DataFrame, keyword: str) -> DataFrame:
    r = one_per_id(readings.select("id", "department_id", "metric_name", "metric_value", "stat_date"))
    r = r.where(F.col("metric_name").contains(keyword))
    return r.join(department_names(departments), "department_id")


def qual_sat(readings: DataFrame, departments: DataFrame, keyword: str = SATISFACTION_KEYWORD) -> DataFrame:
    """Satisfaction per department name: exact mean (6 places), minimum, maximum and readings."""
    out = _satisfaction(readings, departments, keyword).groupBy("department").agg(
        _mean6("metric_value").alias("avg_satisfaction"),
        F.min("metric_value").alias("min_satisfaction"),
        F.max("metric_value").alias("max_satisfaction"),
        F.count(F.lit(1)).alias("readings"),
    )
    return report_order(out, *QUAL_SAT_ORDER)


def satisfaction_trend(readings: DataFrame, departments: DataFrame, keyword: str = SATISFACTION_KEYWORD) -> DataFrame:
    """Monthly satisfaction per department name: readings and exact mean (6 places)."""
    rows = _satisfaction(readings, departments, keyword)
    return rows.groupBy("department", month_start("stat_date").alias("stat_month")).agg(
        F.count(F.lit(1)).alias("readings"), _mean6("metric_value").alias("avg_satisfaction")
    )


def derived_status():
    """Status derived from a reading's value and thresholds.

    The direction comes from the thresholds: a target at or above the
    warning line means higher is better (satisfaction), below it means
    lower is better (infection rate).  Meeting the target is normal;
    between target and warning line is watch; at or past the warning
    line by less than the target-to-warning gap is warning; further is
    breach.  A missing value or threshold cannot be assessed.
    """
    v, t, w = F.col("metric_value"), F.col("target_value"), F.col("warning_value")
    higher = t >= w
    gap = F.abs(t - w)
    # Distance past the target in the bad direction.
    short = F.when(higher, t - v).otherwise(v - t)
    status = (
        F.when(v.isNull() | t.isNull() | w.isNull(), F.lit(NOT_ASSESSED))
        .when(short <= 0, F.lit(STATUS_NORMAL))
        .when(short < gap, F.lit(STATUS_WATCH))
        .when(short < 2 * gap, F.lit(STATUS_WARNING))
        .otherwise(F.lit(STATUS_BREACH))
    )
    return status


def quality_status_recheck(readings: DataFrame) -> DataFrame:
    """Each reading once with its stored status, the status its thresholds imply, and whether they agree."""
    r = one_per_id(
        readings.select(
            "id", "department_id", "metric_name", "stat_date", "metric_value", "target_value", "warning_value", "status"
        )
    )
    d = derived_status()
    return r.select(
        "id", "department_id", "metric_name", "stat_date", "metric_value", "target_value", "warning_value",
        F.col("status").alias("stored_status"), d.alias("derived_status"),
        F.coalesce(F.col("status") == d, F.lit(False)).alias("agrees"),
    )


# Jobs over the tables under ``root``.

def qual_metric_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qual_metric(t.quality_metrics, t.departments)


def qual_sat_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qual_sat(t.quality_metrics, t.departments)


def satisfaction_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return satisfaction_trend(t.quality_metrics, t.departments)


def quality_status_recheck_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_status_recheck(Tables(spark, root).quality_metrics)


# Reference SQL (DuckDB dialect) used as independent checks.

QUAL_METRIC_SQL = """
SELECT d.dept_name AS department, q.metric_name, q.metric_category, q.metric_value, q.unit, q.target_value,
       q.warning_value, q.status, q.period_type, q.stat_date
FROM (SELECT DISTINCT * FROM quality_metrics) q LEFT JOIN departments d ON q.department_id = d.id
"""

QUAL_SAT_SQL = """
WITH q AS (SELECT DISTINCT id, department_id, metric_name, metric_value FROM quality_metrics
           WHERE contains(metric_name, '满意度')),
g AS (SELECT d.dept_name AS department, CAST(sum(metric_value) * 100 AS HUGEINT) AS s, count(metric_value) AS n,
             min(metric_value) AS min_satisfaction, max(metric_value) AS max_satisfaction, count(*) AS readings
      FROM q JOIN departments d ON q.department_id = d.id GROUP BY 1)
SELECT department,
       CAST(sign(s) * ((2 * abs(s) * 10000 + n) // nullif(2 * n, 0)) / 1000000 AS DECIMAL(18,6)) AS avg_satisfaction,
       min_satisfaction, max_satisfaction, readings
FROM g
"""

SATISFACTION_TREND_SQL = """
WITH q AS (SELECT DISTINCT id, department_id, metric_name, metric_value, stat_date FROM quality_metrics
           WHERE contains(metric_name, '满意度')),
g AS (SELECT d.dept_name AS department, CAST(date_trunc('month', stat_date) AS DATE) AS stat_month, count(*) AS readings,
             CAST(sum(metric_value) * 100 AS HUGEINT) AS s, count(metric_value) AS n
      FROM q JOIN departments d ON q.department_id = d.id GROUP BY 1, 2)
SELECT department, stat_month, readings,
       CAST(sign(s) * ((2 * abs(s) * 10000 + n) // nullif(2 * n, 0)) / 1000000 AS DECIMAL(18,6)) AS avg_satisfaction
FROM g
"""

QUALITY_STATUS_RECHECK_SQL = """
WITH q AS (SELECT DISTINCT * FROM quality_metrics),
x AS (SELECT *, CASE WHEN target_value >= warning_value THEN target_value - metric_value
                     ELSE metric_value - target_value END AS short,
             abs(target_value - warning_value) AS gap FROM q),
y AS (SELECT *, CASE WHEN metric_value IS NULL OR target_value IS NULL OR warning_value IS NULL THEN '未评估'
                     WHEN short <= 0 THEN '正常' WHEN short < gap THEN '关注' WHEN short < 2 * gap THEN '预警'
                     ELSE '超标' END AS derived_status FROM x)
SELECT id, department_id, metric_name, stat_date, metric_value, target_value, warning_value, status AS stored_status,
       derived_status, coalesce(status = derived_status, false) AS agrees
FROM y
"""
