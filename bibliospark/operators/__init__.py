"""Reusable DataFrame -> DataFrame operators. Column names are parameters;
no operator reads or writes files."""
