"""wardlens: hospital-operations analytics on Apache Spark.

The package turns the operational tables of a hospital group (registrations,
billing, prescriptions, admissions, discharges, charges, surgeries,
examinations, quality readings) into management reports, dashboard cards,
chart series, audits and streaming views.  Every job is a DataFrame-in,
DataFrame-out function built from Spark's own operators, so Catalyst plans
it and the work spreads over a cluster.

Layout:

* ``sources``   – reading tables under declared schemas, JDBC, JSON export
* ``functions`` – Column helpers: exact rounding, percentages, labels
* ``operators`` – reusable DataFrame operators: de-duplication, latest
  version, ordering and positions, chart series, baskets
* ``plans``     – the reports, cards, audits and analyses
* ``streaming`` – Structured Streaming jobs with restartable state
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
