"""DataFrame -> DataFrame operators; they work on batch and streaming frames alike."""
