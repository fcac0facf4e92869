"""Structured Streaming jobs that incrementally update stored tables.

Results are independent of arrival order, batch size and restarts. This rules out watermarks, which
drop rows based on what was read earlier and delay the final windows until more data arrives.
Instead, lateness is evaluated per row from the arrival timestamp, and each batch updates the stored
rows it affects. State is kept in date-partitioned tables, from which a batch reads only the
affected partitions.
"""
