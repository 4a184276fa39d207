"""Compositions of operators: the reconciliation, payroll and data-quality reports."""
