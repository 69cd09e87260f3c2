"""Hazeline: Spark pipelines that turn raw weather, air-quality and flu responses into validated data models."""

__version__ = "0.1.0"
