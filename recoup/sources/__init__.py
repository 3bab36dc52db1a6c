"""Data sources and sinks: warehouse tables, CSV snapshots, persisted tables and JDBC."""
