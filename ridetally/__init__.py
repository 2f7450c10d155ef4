"""Spark jobs that turn raw hourly bike-rental feeds into tables, reports and demand models."""

__version__ = "0.1.0"
