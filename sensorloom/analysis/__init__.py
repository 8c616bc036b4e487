"""Reports on reliability, sensors, incidents and data quality."""
