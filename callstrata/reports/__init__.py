"""Reports over gold, silver or the raw feed, implemented as DataFrame transformations."""
