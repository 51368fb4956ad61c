"""Fitted models: severity, topics, segments, forecasts and similarity."""
