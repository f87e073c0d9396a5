"""End-to-end jobs that compose the operators and persist their output."""
