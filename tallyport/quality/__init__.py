"""Data quality: warehouse acceptance checks, validation against reference values, and profiling."""
