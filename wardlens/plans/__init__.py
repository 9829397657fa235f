"""Reports, dashboard cards, audits and analyses.

Each function takes DataFrames and returns a DataFrame.  The ``*_job``
functions take ``(spark, root)``, read the tables under ``root`` and run
the function, so a scheduler can call any job by name.
"""
