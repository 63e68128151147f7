"""Sources and sinks: input tables, raw dataset files, models, reports and scratch storage."""
