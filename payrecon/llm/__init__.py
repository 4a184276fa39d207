"""Preparing text corpora for language-model training.

Each module holds one operator and a ready-made job of ``(spark, folder)``
that applies it to a folder of Parquet tables (``documents``, ``pages``,
``benchmark``).  Nothing outside this subpackage imports it.
"""
