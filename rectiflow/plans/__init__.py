"""The batch jobs, one function of (spark, folder) each, grouped by the table they read."""
