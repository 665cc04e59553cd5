"""Readers, validation, quarantine and sinks of the raw exports."""
