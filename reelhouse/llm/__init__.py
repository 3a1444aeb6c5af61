"""Training-data preparation: archives, filters, near duplicates, packing, scoring and sharding."""
