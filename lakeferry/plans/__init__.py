"""Jobs: compositions of operators that read tables, write outputs and report."""
