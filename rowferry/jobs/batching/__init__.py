"""Jobs that plan batches, key ranges and writer assignments."""
