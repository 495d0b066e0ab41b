"""Sources and sinks: raw registry inputs, archives, JSON pages and tables."""
