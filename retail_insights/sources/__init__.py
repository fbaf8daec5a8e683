"""Sources and sinks: raw tables, CSV and JSON deliveries, catalog tables, the weather service."""
