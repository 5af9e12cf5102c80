"""Clean weather-station reports and train time-ordered temperature models on Spark."""

__version__ = "0.1.0"
