"""Column expressions: calendar, extract parsing, text tidying and formatting."""
