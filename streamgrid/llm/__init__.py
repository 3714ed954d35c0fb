"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames: line and passage
deduplication, exact and near-duplicate documents, removal of benchmark
leaks, language identification, page text extraction, licence scans, chat
formatting and source mixing. ``queries`` applies them to a folder of tables.
"""
