"""Reading and writing tables, NDJSON staging, REST fetching and landing-folder files."""
