"""Relational operators of the planner, each a function of DataFrames."""
