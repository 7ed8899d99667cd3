"""Pre-run readiness checks, post-run outcome reports and historical analytics."""
