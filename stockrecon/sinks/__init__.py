"""Sinks: the versioned snapshot store, the audit trail and JDBC export."""
