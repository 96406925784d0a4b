"""Table builders and reports: silver cleaning, the gold star schema and analytics over it."""
