"""The analysis jobs: stage-table builds, result tables and reports.

Functions here take DataFrames and parameters and return DataFrames;
``basketlens.jobs`` wires them to raw folders and the table store.
"""
