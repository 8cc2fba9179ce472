"""DataFrame -> DataFrame transforms. Each works the same on a batch or a stream."""
