"""Readers and writers for landing directories, CSV feeds, monthly tables and the audit log."""
