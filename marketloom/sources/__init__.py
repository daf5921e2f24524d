"""Data sources and sinks: input tables, the warehouse and CSV deliveries."""
