"""Read-only reports on demand, stations and feed data quality."""
