"""Sources and sinks: landed responses, HTTP fetches, catalog tables and CSV."""
