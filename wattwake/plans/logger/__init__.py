"""The logger, which converts value changes into wide snapshots by caching the latest value per sensor code."""
