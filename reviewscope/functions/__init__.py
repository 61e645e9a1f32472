"""Column expressions: dates, text, JSON feed values and ranked pairs."""
