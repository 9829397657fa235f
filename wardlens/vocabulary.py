"""Codes and display texts that decide results.

The operational systems store status codes as Chinese text.  Matching is
exact: a code with a trailing space is a different code.  Callers whose
systems use other codes can pass their own values to the functions that
take them; these are the defaults.
"""

# Outpatient bill status codes: pending, paid, refunded.
BILL_PENDING = "待收费"
BILL_PAID = "已收费"
BILL_REFUNDED = "已退费"

# Bed status codes: occupied, free (a third code, 维修, is under repair).
BED_OCCUPIED = "占用"
BED_FREE = "空闲"

# Admission status code for a patient still in hospital.
IN_HOSPITAL = "在院"

# Quality reading status codes from most to least severe:
# breach, warning, watch, normal.
SEVERITY_ORDER = ("超标", "预警", "关注", "正常")
STATUS_BREACH, STATUS_WARNING, STATUS_WATCH, STATUS_NORMAL = SEVERITY_ORDER

# Substring that marks a satisfaction metric name.
SATISFACTION_KEYWORD = "满意度"
DISCHARGE_DIED = "死亡"

# Expiry labels of a drug batch: near expiry, normal.
NEAR_EXPIRY = "近效期"
EXPIRY_NORMAL = "正常"

# Coverage labels of a consumable: insured, self-paid.
INSURED = "医保"
SELF_PAID = "自费"

# Urgency labels of an operation: emergency, elective.
EMERGENCY = "急诊"
ELECTIVE = "择期"

# Outcome code of a successful operation.
SURGERY_SUCCESS = "成功"

# Dashboard cards in display order: (name, title).  Titles read: total
# patients, outpatients today, inpatients, surgeries today, revenue in
# units of ten thousand, bed occupancy, staff, medicine kinds.
KPI_CARDS = (
    ("kpi_patients", "患者总数"),
    ("kpi_latest_outpatients", "今日门诊量"),
    ("kpi_inpatients", "在院人数"),
    ("kpi_latest_surgeries", "今日手术量"),
    ("kpi_revenue_10k", "总营收(万)"),
    ("kpi_bed_occupancy", "床位使用率"),
    ("kpi_active_staff", "员工人数"),
    ("kpi_medicines", "药品种类"),
)

# Cards whose display text carries thousands separators (counts).
KPI_GROUPED_DISPLAY = frozenset(
    {"kpi_patients", "kpi_inpatients", "kpi_active_staff", "kpi_medicines"}
)

# Full-width semicolon that separates findings in an examination report.
FINDING_SEPARATOR = "；"

# Status code of a reading that cannot be assessed (no value or thresholds).
NOT_ASSESSED = "未评估"

# Display headings of each report's columns, as the report pages show
# them; columns not listed keep their names.
REPORT_HEADINGS = {
    "opd_reg": {"department": "科室", "doctor": "医生", "reg_type": "挂号类型", "registrations": "挂号数",
                "fee_total": "挂号费合计"},
    "opd_diag": {"diagnosis": "诊断", "diagnosis_type": "类型", "cases": "人数"},
    "opd_bill": {"pay_method": "支付方式", "bills": "笔数", "total_amount": "总金额", "insurance_pay": "医保支付",
                 "self_pay": "自付金额", "amount_pct": "金额占比"},
    "inp_admit": {"department": "科室", "admission_source": "入院途径", "patient_condition": "病情",
                  "admissions": "人数", "deposit_total": "押金合计"},
    "inp_discharge": {"department": "科室", "discharge_condition": "出院情况", "discharges": "人数",
                      "avg_los_days": "平均住院天数", "avg_cost": "平均费用", "insurance_total": "医保支付总额"},
    "inp_bed": {"ward": "病区", "ward_type": "病区类型", "bed_count": "床位数", "occupied": "已占用", "free": "空闲",
                "occupancy_pct": "使用率"},
    "inp_bill": {"item_type": "费用类型", "charges": "笔数", "total_amount": "总金额", "avg_amount": "平均金额",
                 "insurance_pay": "医保支付", "self_pay": "自付金额"},
    "drug_stock": {"medicine": "药品名称", "category": "分类", "specification": "规格", "stock_qty": "库存量",
                   "retail_price": "零售价", "expiry_date": "效期", "batch_no": "批号", "supplier": "供应商",
                   "expiry_status": "状态"},
    "drug_rx": {"medicine": "药品名称", "category": "分类", "prescriptions": "处方数", "total_quantity": "总用量",
                "total_amount": "总金额", "avg_amount": "平均金额"},
    "drug_cons": {"item": "耗材名称", "category": "分类", "stock_qty": "库存量", "unit_price": "单价",
                  "stock_value": "库存金额", "supplier": "供应商", "coverage": "医保类型"},
    "surg_record": {"surgery": "手术名称", "surgery_grade": "手术等级", "department": "科室", "surgeon": "主刀医生",
                    "anesthesia_type": "麻醉方式", "outcome": "结果", "surgery_cost": "手术费用", "urgency": "类型"},
    "exam_stat": {"exam_type": "检查类型", "department": "科室", "doctor": "开单医生", "exams": "次数",
                  "abnormal": "异常数", "abnormal_pct": "异常率", "total_cost": "总费用"},
    "equip_stat": {"equipment": "设备名称", "equipment_type": "设备类型", "department": "科室", "usage_days": "使用天数",
                   "total_hours": "总使用时长", "total_uses": "总使用次数", "breakdowns": "故障次数"},
    "fin_daily": {"stat_date": "日期", "outpatient_count": "门诊量", "admission_count": "入院人数",
                  "discharge_count": "出院人数", "surgery_count": "手术量", "total_revenue": "总收入",
                  "total_cost": "总成本", "net_profit": "净利润", "margin_pct": "利润率",
                  "bed_occupancy_rate": "床位使用率", "patient_satisfaction": "满意度"},
    "fin_perf": {"department": "科室", "stat_year": "年份", "stat_month": "月份", "total_revenue": "实际收入",
                 "revenue_target": "目标收入", "attainment_pct": "达成率", "performance_score": "绩效评分",
                 "grade": "等级", "patient_satisfaction": "满意度", "mortality_rate": "死亡率"},
    "fin_ins": {"insurance_type": "医保类型", "status": "结算状态", "settlements": "笔数", "total_cost": "总费用",
                "insurance_pay": "医保支付", "self_pay": "自付金额", "avg_reimbursement_rate": "平均报销比例"},
    "qual_metric": {"department": "科室", "metric_name": "指标名称", "metric_category": "指标类别",
                    "metric_value": "指标值", "unit": "单位", "target_value": "目标值", "warning_value": "预警值",
                    "status": "状态", "period_type": "统计周期"},
    "qual_sat": {"department": "科室", "avg_satisfaction": "平均满意度", "min_satisfaction": "最低满意度",
                 "max_satisfaction": "最高满意度", "readings": "指标数"},
}
