"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents: a function from
DataFrame to DataFrame with its own parameters and full outputs, and a
``*_job(spark, tables_dir)`` entry point that applies it to the ``documents``
table and reports one row per document (or per piece).
"""
