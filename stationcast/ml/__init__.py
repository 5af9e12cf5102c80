"""Fitting, tuning and inspecting temperature models with Spark ML."""
