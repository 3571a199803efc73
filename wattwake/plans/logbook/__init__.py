"""The automatic logbook: daily summaries, trips, engine runs, charging, routes, moorings and logging faults."""
