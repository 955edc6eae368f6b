"""Writers for date-partitioned tables, human-readable extracts and append-only targets."""
