"""Reports on the audit log."""
