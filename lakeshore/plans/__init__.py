"""Named jobs: each takes the folder holding the tables and returns its result."""
