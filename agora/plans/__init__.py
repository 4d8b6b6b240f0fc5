"""Jobs of (spark, folder), each with the same result stated in SQL where it can be."""
