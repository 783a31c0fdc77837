"""Preparing text corpora for language-model training: archive conversion,
filtering, deduplication, decontamination, source mixing and token output.

Every operator takes and returns DataFrames and ignores input columns it does
not name, so tables may carry any others.  ``jobs`` has each operator as a
job of ``(spark, folder)``."""
