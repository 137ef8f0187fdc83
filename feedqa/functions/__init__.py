"""Column expressions: row-rule predicates, file-name stamping and the month-end calendar."""
