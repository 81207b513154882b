"""DataFrame operators: the building blocks of the batch and streaming jobs."""
