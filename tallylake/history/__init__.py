"""Jobs that track changes across Bronze snapshots and their impact on reported metrics."""
