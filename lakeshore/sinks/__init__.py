"""Writers for tables, reports, keyed snapshots, databases and message topics."""
