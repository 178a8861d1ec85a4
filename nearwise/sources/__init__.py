"""Data sources and sinks: input tables with explicit schemas and atomically written outputs."""
