"""Reports on pace, volume, service levels and staffing."""
