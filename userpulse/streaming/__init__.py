"""Structured Streaming versions of the continuous jobs.

Each job runs with an available-now trigger: it processes everything that has
arrived, commits its progress to a checkpoint and stops, so a scheduler can run it
as often as needed and a restart resumes from the checkpoint.
"""
