"""Data sources and sinks: stages, file formats and persisted tables."""
