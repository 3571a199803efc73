"""Strict analysis: filter out implausible rows, then summarize engine operation."""
