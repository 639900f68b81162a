"""Jobs that keep their results current while source rows arrive."""
