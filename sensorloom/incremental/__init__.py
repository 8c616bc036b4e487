"""Tables that are updated incrementally, one batch of readings at a time."""
