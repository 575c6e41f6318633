"""Batch jobs that combine operators, publish tables, quarantine invalid rows and log counts."""
