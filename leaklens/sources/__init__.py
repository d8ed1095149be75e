"""Sources and sinks: declared schemas, conformed loading, table bundles and report export."""
