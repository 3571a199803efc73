"""Flagged analysis: keep every row, mask implausible readings, and compute odometer and hour meter totals."""
