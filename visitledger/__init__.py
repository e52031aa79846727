"""Payroll, audit calls and verification for field workers' visit reports, on Apache Spark."""

__version__ = "0.1.0"
