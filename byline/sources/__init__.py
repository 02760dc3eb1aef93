"""Readers and writers: the article tables, uploaded CSV files and report files."""
