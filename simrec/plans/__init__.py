"""The named jobs.  Each is a function ``(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write
results put them under :func:`simrec.sources.tables.output_root` and return
the written result read back.
"""
