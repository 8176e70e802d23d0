"""Structured Streaming jobs: the action log and the notification and request tables as streams.

Each job reads its table with the file stream source, keeps its progress
in a checkpoint folder under the job's state folder, and can be stopped and
restarted at any point: stateful counts live in Spark's state store, and
the action-log jobs commit each micro-batch through ``ChangeState``, which
skips every ``seq`` already handled.
"""
