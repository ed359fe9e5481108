"""Screen chat messages against labelled example texts using Spark."""

__version__ = "0.1.0"
