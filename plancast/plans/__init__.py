"""Reports and checks: each function builds one logical plan from the raw tables."""
