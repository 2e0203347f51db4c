"""Spanlake: Bronze, Silver and Gold tables for LLM agent telemetry, built on Apache Spark."""

__version__ = "0.1.0"
