"""Graph analysis of the flight network: reachability, centrality and airport time zone offsets."""
