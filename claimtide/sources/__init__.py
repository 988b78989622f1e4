"""Data sources and sinks: tables, message feeds and progress journals."""
