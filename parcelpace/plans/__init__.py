"""Pipeline steps from raw scans to capacity per area, each usable on its own."""
