"""Jobs over the project tables, and the end-to-end coverage runs."""
