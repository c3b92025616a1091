"""Sinks for downstream exports and human-readable reports. Each overwrites its own previous output."""
