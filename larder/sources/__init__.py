"""Sources and sinks: the landing log of order payloads, the staged lake and the warehouse."""
