"""Structured Streaming versions of the running reports.

Every job reads a store extract as a stream (files in arrival order), keeps
its progress in a checkpoint folder below the session's shared folder, and
can be stopped and restarted without losing or double counting rows.
"""
