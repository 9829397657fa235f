"""Lookups shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def department_names(departments: DataFrame, key: str = "department_id") -> DataFrame:
    """``(key, department)`` from the department master list."""
    return departments.select(F.col("id").alias(key), F.col("dept_name").alias("department"))


def staff_names(staff: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, name)`` from the staff master list."""
    return staff.select(F.col("id").alias(key), F.col("name").alias(name))
