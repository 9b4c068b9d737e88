"""A Spark lakehouse for clinical records, from raw pages to bronze, silver history and gold."""
