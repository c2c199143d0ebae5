"""Batch jobs that turn raw text into published output files.

Each job takes raw lines from files or a table, writes its results and rejected records as a single
`Run` under `output`, and returns its main result.
"""
