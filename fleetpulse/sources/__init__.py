"""Sources and sinks: topic-shaped tables and streams, and the typed tables."""
