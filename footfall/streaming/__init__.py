"""Streaming jobs.

Each job is a :class:`~footfall.streaming.job.StreamJob` that stores its tables and checkpoint in
one directory. A companion query function taking ``(spark, source, folder)`` runs the job on all
available source data and returns the stored result. Reusing a directory resumes from its
checkpoint.
"""
