"""Operators: schema store, drift policy, admission control, table commits and reports."""
