"""Jobs that write tables and reports. Each job publishes its results atomically."""
