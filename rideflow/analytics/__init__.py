"""Reports on the silver tables: revenue, fares, fleet, riders and zones."""
