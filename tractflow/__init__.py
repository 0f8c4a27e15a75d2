"""Small-area panel and policy-evaluation jobs on Spark DataFrames.

``tractflow.functions`` holds column expressions, ``tractflow.sources`` the
table readers and writers, ``tractflow.operators`` the DataFrame-to-DataFrame
building blocks, ``tractflow.plans`` the named jobs over a folder of input
tables, and ``tractflow.streaming`` the permit stream jobs.
"""
