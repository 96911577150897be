"""Plan versus actual: weekly reports, points attainment, and plan consistency checks."""
