"""Operators: functions from DataFrames (plus parameters) to a DataFrame."""
