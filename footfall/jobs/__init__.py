"""Batch jobs that persist their results: table loads, data cleaning and recurring reports."""
