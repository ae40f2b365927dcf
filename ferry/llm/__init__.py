"""Preparation of text corpora for language-model training.

Each module holds one operator on document tables: a general function on a
DataFrame, and a function of ``(spark, source_dir)`` that applies it to the
tables of a folder.  ``corpus_pipeline.py`` at the top of the repository chains
several of them.
"""
