"""Ready-made queries over a folder of input tables, and the end-to-end jobs.

Every query takes ``(spark, folder)`` and returns a DataFrame.
"""
