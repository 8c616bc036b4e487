"""PySpark analytics for sensor readings from fleets of industrial equipment."""

__version__ = "0.1.0"
