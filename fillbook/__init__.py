"""Trade journals and trading analytics for many accounts at once, on Apache Spark."""

__version__ = "0.1.0"
