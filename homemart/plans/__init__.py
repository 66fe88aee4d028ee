"""The batch jobs, one module per subject, and their reference SQL."""
