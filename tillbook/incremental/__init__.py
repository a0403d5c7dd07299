"""Update stored tables incrementally, batch by batch, instead of running a full refresh."""
