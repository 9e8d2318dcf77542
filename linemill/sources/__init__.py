"""Sources and sinks: text files, line tables and catalog tables."""
