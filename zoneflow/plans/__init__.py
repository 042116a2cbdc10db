"""End-to-end jobs composed from the operators: extract, migrate, promote, report, publish."""
