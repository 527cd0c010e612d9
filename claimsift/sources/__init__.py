"""Data sources and sinks: input tables, landing directories, saved reports and job outputs."""
