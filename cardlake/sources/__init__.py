"""Stored tables, landed CSV folders and field specs."""
