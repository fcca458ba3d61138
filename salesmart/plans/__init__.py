"""Jobs and reports: dimensions, facts, the load, reports and learned scores."""
