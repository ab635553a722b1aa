"""An end-to-end application of the library: ingestion, maintenance and reporting for a weather platform.

Every job takes a SparkSession and the directory containing the platform's tables, and returns a DataFrame.
Jobs that write data use their own scratch lakehouse and return the results read back from it.
"""
