"""Fitted models: delivery duration, lateness, volume and driver behaviour."""
