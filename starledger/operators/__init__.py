"""DataFrame transformations shared by the tracker's batch and streaming jobs."""
