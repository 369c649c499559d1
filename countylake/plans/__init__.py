"""The jobs.

Each module holds pure ``DataFrame -> DataFrame`` transforms and, for each job,
a function of ``(spark, source_dir)`` that reads the landing tables under
``source_dir``, runs the transform and, where the job stores a table, writes it
to the lake of that source folder.
"""
