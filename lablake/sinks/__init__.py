"""Sinks: zone tables, service tables and exports."""
