"""Predefined queries: functions that take a session and an export folder and return a DataFrame.

They run the library's jobs and analyses on an export's datasets for the standard reporting year.
Jobs that write data perform real writes to their own files and tables under the shared
checkpoint folder, so the export is never modified.

Where a query can be expressed in SQL, the adjacent `<QUERY NAME>_SQL` constant holds a simple
reference implementation in DuckDB's dialect, and the tests compare the query's result against it.
"""
