"""Request-driven jobs: validate request tables and run them as Spark plans."""
