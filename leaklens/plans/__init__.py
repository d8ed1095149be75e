"""End-to-end jobs, idempotent partition refresh with a run log, and resumable backfills."""
