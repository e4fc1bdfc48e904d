"""Sinks: staging and target tables, and header-first text exports."""
