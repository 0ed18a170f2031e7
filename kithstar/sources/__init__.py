"""I/O for raw text inputs, stored tables, reports and scratch space."""
