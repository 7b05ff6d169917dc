"""Sources and sinks: bronze and landing files, dictionary, configuration tables."""
