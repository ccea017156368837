"""Jobs that write tables: the monthly run, its stages, and the handling of resent files."""
