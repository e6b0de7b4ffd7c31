"""Jobs that evaluate models using their scores on historical connections and their logged runs."""
