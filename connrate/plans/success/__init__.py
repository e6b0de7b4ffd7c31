"""Historical connection outcomes: success rates, missed connections and approximate statistics."""
