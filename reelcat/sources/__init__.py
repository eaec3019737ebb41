"""Sources and sinks: declared schemas, catalog loading, the versioned table
store used for every written table, and the JDBC connector."""
