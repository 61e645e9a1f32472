"""Queries and jobs over a folder of tables: each function takes a session and the folder."""
