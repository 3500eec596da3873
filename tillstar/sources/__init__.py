"""Table sources and sinks: input deliveries, the warehouse and scratch storage."""
