"""Delivery capacity planning on Spark: estimate how many parcels a driver can deliver tonight."""

from parcelpace.session import session_builder
from parcelpace.settings import ModelSettings, Settings

__all__ = ["ModelSettings", "Settings", "session_builder"]
