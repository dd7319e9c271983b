"""Profile, clean, validate and analyse road-accident records on Apache Spark."""

__version__ = "0.1.0"
