"""Jobs composed from the steps: progress marks, incremental merges, trusted
refreshes, serving loads, SQL views and the whole refresh."""
