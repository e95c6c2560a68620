"""Data sources and sinks: the landing zone, downloaded files, the warehouse and CSV exports."""
