"""Archive writers: SequenceFile, text, Parquet and run directories."""
