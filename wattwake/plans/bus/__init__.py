"""Bus monitor: signal decoding, service admission and change detection."""
