"""Feature jobs and reports, each built as a DataFrame plan.

Every module offers DataFrame -> DataFrame transforms (the reusable part) and job
functions of ``(spark, root, ...)`` that read the exports below a dataset folder,
apply the transform and, where the job publishes a table, write it.
"""
