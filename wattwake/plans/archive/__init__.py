"""Archive jobs: merging uploads, deduplication, retention, daily logs and daily totals."""
