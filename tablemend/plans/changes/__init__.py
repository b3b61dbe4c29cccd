"""Jobs that validate change feeds and apply them to stored tables."""
