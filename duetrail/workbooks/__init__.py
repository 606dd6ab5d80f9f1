"""Bulk XLSX workbook jobs: validate and read uploads, and export reports.

Python tasks only unpack and pack the archives. Type casting, validation and formatting run as
Spark expressions.
"""
