"""Jobs over stored tables and landed folders: (spark, path) -> DataFrame."""
