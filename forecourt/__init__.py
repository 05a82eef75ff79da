"""Lake, warehouse and reporting jobs for a car dealership, on PySpark."""

__version__ = "0.1.0"
