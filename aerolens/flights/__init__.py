"""Flight domain logic: schema, labels, class rebalancing and standard reports."""
