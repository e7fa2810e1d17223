"""Jobs that ingest source tables and raw import files into staging."""
