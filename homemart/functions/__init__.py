"""Column-level functions shared by the jobs."""
