"""Application decisions, audit logging and reports on both."""
