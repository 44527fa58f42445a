"""Models trained on the silver tables, using aggregations where possible and MLlib otherwise."""
