"""Card-fraud detection, scoring and reporting on Apache Spark."""

__version__ = "0.3.0"
