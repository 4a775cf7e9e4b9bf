"""Jobs: each reads named tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
dashboard's defaults, and plans the whole computation lazily; jobs that
write (refreshes, streams, landings) do so before returning the read-back
result.
"""
