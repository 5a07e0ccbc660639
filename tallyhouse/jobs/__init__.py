"""End-to-end jobs that compose operators and publish files and tables."""
