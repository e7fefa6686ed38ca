"""Landing tables, raw bar files, vendor exports and CSV bar tables."""
