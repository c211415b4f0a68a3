"""Runnable plans: each function takes a session and the folder holding the lake's
tables and returns the DataFrame a report or job produces."""
