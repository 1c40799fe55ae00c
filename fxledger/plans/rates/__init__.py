"""Planning, fetching, validating and forward-filling official exchange rates."""
