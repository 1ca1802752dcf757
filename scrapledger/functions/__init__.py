"""Column expressions built from native Spark functions; none of them triggers a job."""
