"""The jobs by name, end-to-end plans, and SQL statements of job results."""
