"""Whole runs over a snapshot store: load, finalize, reopen, restart, restore."""
