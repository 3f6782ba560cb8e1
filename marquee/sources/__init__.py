"""Sources and sinks: the tab-separated dumps, stored columnar tables, CSV export."""
