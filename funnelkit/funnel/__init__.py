"""Business definitions: code values, KPI rules and organizational unit membership."""
