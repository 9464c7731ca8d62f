"""Structured Streaming versions of the reports.

Every stream reads the event logs as folders of appended Parquet files
with their declared schemas and keeps its progress in a checkpoint.  Most
keep one row per order, user or courier in Spark's streaming state
(``state``): the earliest time of a user, the flags of an order, the counts
of a courier's day.  These don't depend on the order of arrival, so no row
is ever dropped as late, and a batch repeated after a failure changes
nothing.  The others write the dates that a batch touches anew.
"""
