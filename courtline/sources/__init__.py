"""Sources and sinks: landed match documents, run history, exports."""
