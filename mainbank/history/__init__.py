"""Build change events, validity intervals and current-state tables from snapshots and redelivered records."""
