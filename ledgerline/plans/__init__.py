"""Jobs composed from operators: silver, gold and full refreshes, and named queries."""
