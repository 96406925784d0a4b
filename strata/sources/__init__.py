"""Sources and sinks: source tables, delimited extracts and the layered table catalog."""
