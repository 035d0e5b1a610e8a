"""I/O for input tables, seeds, universe files, external services, the warehouse and reports."""
