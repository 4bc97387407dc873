"""Ready-to-run queries and composed jobs over a folder of tables."""
