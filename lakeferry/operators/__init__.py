"""DataFrame -> DataFrame operators over a log and its control tables."""
