"""Star schema tables and the jobs that load them."""
