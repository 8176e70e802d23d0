"""supplydesk: Spark jobs for a field supply-request desk.

Technologists file request lines for well-workover crews, dispatchers assign
them to executors, executors report progress and technologists confirm or
cancel.  This package holds the batch and streaming jobs that answer the
desk's questions (work queues, ageing, executor workload, period reports) and
roll the request tables forward from the day's raw inputs, all as Spark
DataFrame plans.
"""

__version__ = "0.1.0"
