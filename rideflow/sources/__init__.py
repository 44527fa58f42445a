"""Readers and writers for input tables, the landing zone, dead-letter queues and the warehouse."""
