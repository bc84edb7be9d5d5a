"""Daily sales loading, quality gating, anomaly detection and reporting on Apache Spark."""

__version__ = "0.1.0"
