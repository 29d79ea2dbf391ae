"""Sources and sinks: declared table schemas, the export loader, validated landing and report writers."""
