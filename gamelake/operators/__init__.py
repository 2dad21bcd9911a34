"""DataFrame operators: silver, gold, reports, quality checks, economy rules
and message-log ingest. Each takes and returns DataFrames and does no I/O."""
