"""Jobs: each reads the tables under a root folder, runs operators and, where
the job produces a table, writes it and returns it read back."""
