"""Readers and writers: tables, snapshot files, versioned tables and JSON outputs."""
