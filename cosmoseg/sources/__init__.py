"""Sources and sinks: input tables, stored pages and the library's own tables."""
