"""Column expressions and JSON message encodings shared by the jobs."""
