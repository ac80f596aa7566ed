"""Batch analyses.

Each analysis is a function from DataFrames to a DataFrame. A companion query function takes
``(spark, source)``, reads the source's tables and runs the analysis on them.
"""
