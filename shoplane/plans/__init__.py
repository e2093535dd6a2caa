"""Named queries and jobs over a folder of shop tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that write (loads, repairs, exports, streams) work under the session's
checkpoint folder and return what they wrote, read back.
"""
