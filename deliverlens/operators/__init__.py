"""Reusable DataFrame building blocks of the reports.

Each operator takes DataFrames with the named columns and returns a lazy
DataFrame.  None collects rows or sets session configuration.
"""
