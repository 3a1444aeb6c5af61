"""reelhouse: a film and television warehouse and its analytics, built on Apache Spark.

Raw catalogue dumps are landed with lineage columns (bronze), cleaned under
named row rules (silver) and folded into dimensions and facts with stable
surrogate keys (gold). Exploration reports, table profiling and web-page
extraction of the code lists run as Spark jobs over the same tables.
"""
