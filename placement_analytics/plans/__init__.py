"""Jobs that read the tables, run a plan and write durable, restartable output."""
