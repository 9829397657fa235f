"""Declared schemas of the hospital tables.

``HOSPITAL_SCHEMAS`` has the twelve tables that are ingested and audited,
``REPORT_SCHEMAS`` those that only reports and dashboard cards read.

The first column of each declaration is the table's key; ``ingest``
sets aside rows whose key is NULL.  Money, rates and scores are
``decimal(14,2)``; timestamps carry no time zone.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOSPITAL_SCHEMAS = {
    "departments": _schema(
        ("id", LongType()), ("dept_name", StringType()), ("dept_code", StringType())
    ),
    "staff": _schema(
        ("id", LongType()), ("name", StringType()), ("department_id", LongType()),
        ("title", StringType()), ("is_active", IntegerType()), ("hired_on", DateType()),
    ),
    "medicines": _schema(
        ("id", LongType()), ("generic_name", StringType()), ("category", StringType()),
        ("specification", StringType()), ("unit_price", MONEY),
    ),
    "outpatient_registrations": _schema(
        ("id", LongType()), ("patient_id", LongType()), ("reg_date", DateType()),
        ("department_id", LongType()), ("doctor_id", LongType()), ("reg_type", StringType()),
        ("reg_fee", MONEY), ("created_at", TimestampNTZType()),
    ),
    "outpatient_billing": _schema(
        ("id", LongType()), ("registration_id", LongType()), ("pay_method", StringType()),
        ("total_amount", MONEY), ("insurance_pay", MONEY), ("self_pay", MONEY),
        ("status", StringType()), ("updated_at", TimestampNTZType()),
    ),
    "prescription_items": _schema(
        ("id", LongType()), ("prescription_id", LongType()), ("registration_id", LongType()),
        ("medicine_id", LongType()), ("quantity", IntegerType()), ("amount", MONEY),
        ("prescribed_at", TimestampNTZType()),
    ),
    "examinations": _schema(
        ("id", LongType()), ("registration_id", LongType()), ("exam_type", StringType()),
        ("department_id", LongType()), ("order_doctor_id", LongType()),
        ("patient_age", IntegerType()), ("is_abnormal", IntegerType()), ("exam_cost", MONEY),
        ("exam_time", TimestampNTZType()), ("result_text", StringType()),
    ),
    "inpatient_admissions": _schema(
        ("id", LongType()), ("patient_id", LongType()), ("department_id", LongType()),
        ("admission_source", StringType()), ("patient_condition", StringType()),
        ("deposit_amount", MONEY), ("status", StringType()), ("admitted_at", TimestampNTZType()),
    ),
    "discharges": _schema(
        ("admission_id", LongType()), ("discharge_condition", StringType()),
        ("los_days", IntegerType()), ("total_cost", MONEY), ("insurance_pay_amount", MONEY),
        ("discharged_at", TimestampNTZType()),
    ),
    "inpatient_billing": _schema(
        ("id", LongType()), ("admission_id", LongType()), ("item_type", StringType()),
        ("item_name", StringType()), ("amount", MONEY), ("insurance_pay", MONEY),
        ("self_pay", MONEY), ("charged_at", TimestampNTZType()),
    ),
    "surgeries": _schema(
        ("id", LongType()), ("surgery_name", StringType()), ("surgery_type", StringType()),
        ("department_id", LongType()), ("surgeon_id", LongType()),
        ("anesthesia_type", StringType()), ("outcome", StringType()), ("surgery_cost", MONEY),
        ("is_emergency", IntegerType()), ("surgery_date", DateType()),
    ),
    "quality_metrics": _schema(
        ("id", LongType()), ("department_id", LongType()), ("metric_name", StringType()),
        ("metric_category", StringType()), ("metric_value", MONEY), ("unit", StringType()),
        ("target_value", MONEY), ("warning_value", MONEY), ("status", StringType()),
        ("period_type", StringType()), ("stat_date", DateType()),
        ("recorded_at", TimestampNTZType()),
    ),
}

REPORT_SCHEMAS = {
    "patients": _schema(
        ("id", LongType()), ("name", StringType()), ("gender", StringType()), ("birth_date", DateType()),
        ("document_no", StringType()), ("phone", StringType()),
    ),
    "suppliers": _schema(("id", LongType()), ("supplier_name", StringType())),
    "wards": _schema(
        ("id", LongType()), ("ward_name", StringType()), ("ward_type", StringType()), ("bed_count", IntegerType())
    ),
    "beds": _schema(("ward_id", LongType()), ("status", StringType())),
    "outpatient_diagnoses": _schema(("diagnosis_name", StringType()), ("diagnosis_type", StringType())),
    "medicine_inventory": _schema(
        ("medicine_id", LongType()), ("supplier_id", LongType()), ("stock_qty", IntegerType()),
        ("retail_price", MONEY), ("expiry_date", DateType()), ("batch_no", StringType()),
    ),
    "consumables": _schema(
        ("item_name", StringType()), ("category", StringType()), ("stock_qty", IntegerType()),
        ("unit_price", MONEY), ("supplier_id", LongType()), ("is_medical_ins", IntegerType()),
    ),
    "equipment_usage": _schema(
        ("equipment_name", StringType()), ("equipment_type", StringType()), ("department_id", LongType()),
        ("usage_hours", MONEY), ("usage_count", IntegerType()), ("is_breakdown", IntegerType()),
    ),
    "daily_operations": _schema(
        ("stat_date", DateType()), ("department_id", LongType()), ("outpatient_count", IntegerType()),
        ("admission_count", IntegerType()), ("discharge_count", IntegerType()), ("surgery_count", IntegerType()),
        ("total_revenue", MONEY), ("total_cost", MONEY), ("net_profit", MONEY), ("bed_occupancy_rate", MONEY),
        ("patient_satisfaction", MONEY),
    ),
    "department_performance": _schema(
        ("department_id", LongType()), ("stat_year", IntegerType()), ("stat_month", IntegerType()),
        ("total_revenue", MONEY), ("revenue_target", MONEY), ("performance_score", MONEY), ("grade", StringType()),
        ("patient_satisfaction", MONEY), ("mortality_rate", MONEY),
    ),
    "insurance_settlements": _schema(
        ("insurance_type", StringType()), ("status", StringType()), ("total_cost", MONEY), ("insurance_pay", MONEY),
        ("self_pay", MONEY), ("reimbursement_rate", MONEY),
    ),
}

HOSPITAL_TABLES = tuple(HOSPITAL_SCHEMAS)
