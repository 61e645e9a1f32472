"""Reading tables and raw JSON feeds, and writing reports and tables."""
