"""Reading the input tables, the sale feed (batch and stream) and relational stores."""
