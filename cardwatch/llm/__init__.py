"""Preparing text for language-model training: cleaning, language
identification, near-duplicate and line de-duplication, benchmark
decontamination, mixing, token files, page extraction, chat tool calls and
secret scanning.

Operators take and return DataFrames.  The functions of ``(spark,
tables_dir)`` beside them read the stored tables from that folder and run an
operator over all of them.
"""
